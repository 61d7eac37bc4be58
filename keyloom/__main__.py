"""``python -m keyloom`` runs the command line (see :mod:`keyloom.cli`)."""

from keyloom.cli import main

main()
