"""Ready-made batch jobs over keyed logs.

Every query function takes ``(spark, source_dir)`` and returns a DataFrame; the
input tables are read from ``source_dir/<table>.parquet``. ``run_*`` functions
take input and output locations and write their results as Parquet tables.
"""
