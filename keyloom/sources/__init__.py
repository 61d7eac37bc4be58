"""Reading keyed logs and writing tables and keyed logs."""
