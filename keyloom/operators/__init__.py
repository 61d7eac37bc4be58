"""DataFrame -> DataFrame building blocks that chain with ``DataFrame.transform``."""
