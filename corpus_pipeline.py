"""From raw documents to a mixed, encoded training corpus.

Stages, in order: toxic documents go; lines that spread over many sources go;
one document of each near-duplicate group stays; the sources are mixed to
target weights; the texts are encoded. Files are read in any order, so the
encoded corpus has the column ``mix_position``: order by it to get the mix. Each stage works on all that the one
before it kept. Its result is written to the shared checkpoint folder, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import read_table, stored, with_file_order
from keyloom.llm.lines import remove_spread_lines
from keyloom.llm.mixing import mix_sources
from keyloom.llm.pieces import encode_pieces, read_model
from keyloom.llm.simhash import keep_one_per_group
from keyloom.llm.toxicity import drop_toxic


def clean_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the labelled ones show not to be toxic."""
    return drop_toxic(docs, read_table(spark, source_dir, "labels"))


def own_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that spread over the sources; ``n_chars`` follows the text."""
    cut = remove_spread_lines(docs)
    length = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs, words=3, max_bits=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents in the order of the mix."""
    return mix_sources(docs).orderBy("mix_position").select(*docs.columns)


def encoded_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents with their place in the mix, ``mix_position``, and the piece ids of their texts."""
    return encode_pieces(with_file_order(docs, "mix_position"), read_model())


STAGES = [
    ("toxicity", clean_documents),
    ("line dedup", own_lines),
    ("near-duplicates", distinct_documents),
    ("mix", mixed_sources),
    ("encode", encoded_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The encoded corpus made from table ``documents`` of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
