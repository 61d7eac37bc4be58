"""keyloom: keyed-log analytics on Spark.

Keyed logs (records of key, value and an arrival number ``seq``) are turned into
tables, running aggregates, changelogs and point-in-time enrichments with the
DataFrame API, in batch and in Structured Streaming.

Layout:

* ``keyloom.functions``  column expressions (text, JSON, time, binary codecs)
* ``keyloom.sources``    reading logs and writing tables and keyed logs
* ``keyloom.operators``  DataFrame -> DataFrame building blocks
* ``keyloom.plans``      the ready-made batch jobs
* ``keyloom.streaming``  the same jobs as restartable streaming queries
"""

__version__ = "0.1.0"
