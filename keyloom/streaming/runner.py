"""Running streaming jobs: work folders, log streams, sinks and read-back."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from keyloom.operators.tables import latest_records
from keyloom.sources.logs import log_schema

BATCH_ID = "batch_id"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is
    made and set; on a cluster the setting is required."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="keyloom-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "keyloom-runs", f"{name}-{uuid.uuid4().hex}")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_log_stream(spark: SparkSession, path: str, binary_value: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A keyed log at ``path`` read as a file stream with an explicit schema.

    ``path`` is a folder of Parquet files, or one Parquet file (streamed from
    its folder with a name filter). A first run starts at the earliest file; a
    restart resumes after the last committed one. By default all new files make one
    micro-batch, so jobs that depend on the order of ``seq`` see them in order
    whatever the files' times; ``max_files_per_trigger`` caps it, for logs
    whose files arrive in ``seq`` order."""
    reader = spark.readStream.schema(log_schema(binary_value))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop. State and progress live in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    Only this job writes ``batch_id=N``, and only for batch N; a batch that is
    replayed after a failure rewrites that folder, so every batch lands once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_ID}={batch_id}"))
    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches written by :func:`batch_folders`, with a ``batch_id`` column."""
    return spark.read.parquet(path)


def read_upserts(spark: SparkSession, path: str, key: str, before: int | None = None) -> DataFrame:
    """The table kept by per-batch upserts: each key's row from its latest batch
    (of those ``before`` the given one)."""
    batches = read_batches(spark, path)
    if before is not None:
        batches = batches.where(batches[BATCH_ID] < before)
    cols = [c for c in batches.columns if c != BATCH_ID]
    return latest_records(batches, key, BATCH_ID).select(*cols)
