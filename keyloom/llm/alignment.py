"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cover a text's bytes, so each gives a rising list of byte
offsets where its tokens end. The shorter list is looked up in the longer one
by galloping: from the last place found the step doubles until it passes the end, then a
binary search closes in. Ends that both lists hold cut the tokens into groups;
between them, the ranks of two neighbouring ends bound the tokens that
overlap the one between. Neither tokenizer joins anything across a single space between
two words, so a word's alignment is worked out once and looked up after that.

Every pair of overlapping tokens is weighed by the number of documents that
hold it. The most frequent pairs, a fixed number of them, are sent to all tasks.
The rest goes through a join, in which no pair can then be hot.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import byte_of_letter, map_batches, read_table, stored

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
MARK = "▁"
SPECIAL = ("<|endoftext|>",)  # entries that stand for no text
# How a byte-level BPE parts a text before merging: contractions, letters, numbers, other signs, white space.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
SENT_PAIRS = 1 << 18
SLICE = 500  # documents whose alignments a task holds at a time
WORDS_KEPT, LONGEST_KEPT = 1 << 18, 50
COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]


def gallop(short: list[int], long: list[int]) -> list[int]:
    """Place in ``long`` of the first end not below each end of ``short``; both rise, and the last ends are equal."""
    ranks, at, last = [], 0, len(long) - 1
    for end in short:
        low, step = at, 1
        while at < last and long[at] < end:
            low, at = at + 1, min(at + step, last)
            step *= 2
        at = bisect_left(long, end, low, at)
        ranks.append(at)
    return ranks


def align(a_ends: list[int], b_ends: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Groups, as the numbers of first and second tokens up to the end of each, and
    all pairs of places of overlapping tokens."""
    swap = len(a_ends) > len(b_ends)
    short, long = (b_ends, a_ends) if swap else (a_ends, b_ends)
    groups, links, start = [], [], 0
    for k, (end, rank) in enumerate(zip(short, gallop(short, long))):
        links += [(k, other) for other in range(start, rank + 1)]
        start = rank
        if long[rank] == end:
            groups.append((k + 1, rank + 1))
            start += 1
    if swap:
        return [(a, b) for b, a in groups], [(a, b) for b, a in links]
    return groups, links


class WordAlignments(dict):
    """Alignment of each word with the space before it: counts of tokens, groups and
    links, the links' pairs of ids and the groups as text; None if a tokenizer doesn't give the word back."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        super().__init__()
        letters = byte_of_letter()
        self.a_bytes = {i: bytes(letters[c] for c in entry) for entry, i in json.loads(first)["model"]["vocab"].items()
                        if entry not in SPECIAL}
        self.a = Encoding("first", pat_str=PRETOKENS, mergeable_ranks={b: i for i, b in self.a_bytes.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=second)
        names = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes((int(name[3:5], 16),)) if self.b.is_byte(i) else name.replace(MARK, " ").encode() for i, name in names]
        self.text = list(map(str, range(max(len(names), *self.a_bytes) + 1)))

    def __missing__(self, word: str) -> tuple | None:
        made = self.aligned(word)
        if len(word) <= LONGEST_KEPT and len(self) < WORDS_KEPT:
            self[word] = made
        return made

    def aligned(self, word: str) -> tuple | None:
        a, b = self.a.encode_ordinary(f" {word}"), self.b.encode(word)
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {word}".encode():
            return None
        groups, links = align(list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes))))
        pairs = array("q", [a[i] << 32 | b[j] for i, j in links]).tobytes()
        a_text, b_text = [self.text[i] for i in a], [self.text[i] for i in b]
        spans, i, j = [], 0, 0
        for k, m in groups:
            spans.append(f"{','.join(a_text[i:k])}|{','.join(b_text[j:m])}")
            i, j = k, m
        return len(a), len(b), len(groups), len(links), pairs, ";".join(spans)


@lru_cache(1)
def word_alignments(first: str, second: bytes) -> WordAlignments:
    """The table of the two tokenizers, once per Python worker."""
    return WordAlignments(first, second)


def aligned_text(known: WordAlignments, text: str | None) -> tuple[np.ndarray, bytes, str]:
    """Sums of :data:`COLUMNS`, the id pairs of all links and the groups of a whole text.

    Null, empty and texts that a tokenizer changes have none."""
    words = [known[word] for word in BETWEEN_WORDS.split(text)] if text else []
    if not words or None in words:
        return np.zeros(len(COLUMNS), np.int64), b"", ""
    *counts, pairs, groups = zip(*words)
    return np.array([sum(c) for c in counts]), b"".join(pairs), ";".join(groups)


def align_tokens(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Groups and links of every document's tokens under two tokenizers.

    ``first`` is the text of a byte-level BPE's file (merges are taken in the order of its vocabulary), ``second`` a SentencePiece
    model. The result has ``row`` (a number for each document), ``doc_id``, the counts of :data:`COLUMNS`, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids of the first and second tokens of each group), ``pairs`` (the distinct linked pairs,
    each the first id times 2 ** 32 plus the second) and ``times`` (links of each pair). Null, empty and texts that a
    tokenizer doesn't give back have zeros, no groups and no pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = word_alignments(first, second), TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            found = [aligned_text(known, text.as_py()) for text in batch.column(1)]
            counts = np.array([sums for sums, _, _ in found], np.int64).reshape(-1, len(COLUMNS))
            links = [np.unique(np.frombuffer(pairs, np.int64), return_counts=True) for _, pairs, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(found))), batch.column(0), *(pa.array(c) for c in counts.T.copy()),
                 pa.array([groups for _, _, groups in found], pa.string()), *(lists(part) for part in zip(*links))], names)
            row += len(found)

    names = ["row", "doc_id", *COLUMNS, "groups", "pairs", "times"]
    key = docs.schema["doc_id"].dataType.simpleString()
    longs = "".join(f"{c} long, " for c in COLUMNS)
    return map_batches(docs.select("doc_id", "text"), run,
                       f"row long, doc_id {key}, {longs}groups string, pairs array<bigint>, times array<bigint>")


def lists(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """Integer arrays as one column of lists."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.zeros(0, np.int64)])))


def pair_documents(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, the number of documents that hold it linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    return map_batches(aligned.select("pairs"), run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``aligned``, a written result of :func:`align_tokens`, with ``n_best`` and ``count_sum`` in place of
    ``pairs`` and ``times``.

    A link's weight is the number of documents that hold its pair. ``count_sum`` adds the weights up; ``n_best``
    counts the links that weigh as much as any pair with the same first id."""
    counts = stored(pair_documents(aligned), "pair-documents")
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    most = best.toPandas()  # a row for each id of the first vocabulary at most
    top = np.zeros(int(most["a"].max()) + 1 if len(most) else 1, np.int64)
    top[most["a"].astype(int)] = most["most"]
    sent = counts.orderBy(F.desc("n"), "pair").limit(sent_pairs).toPandas().sort_values("pair")
    table = aligned.sparkSession.sparkContext.broadcast((sent["pair"].to_numpy(np.int64), sent["n"].to_numpy(np.int64), top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, weights, top = table.value
        for batch in batches:
            pairs, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            place = np.minimum(np.searchsorted(frequent, pairs), max(0, len(frequent) - 1))
            hit = frequent[place] == pairs if len(frequent) else np.zeros(len(pairs), bool)
            weight = np.where(hit, weights[place], 0) if len(frequent) else np.zeros(len(pairs), np.int64)
            ends = batch.column(1).offsets.to_numpy() - batch.column(1).offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], np.cumsum(part)])[ends])
                    for part in (times * (hit & (weight == top[pairs >> 32])), times * weight)]
            rare = np.concatenate([[0], np.cumsum(~hit)])[ends].astype(np.int32)
            left = [pa.ListArray.from_arrays(pa.array(rare), pa.array(part[~hit], pa.int64())) for part in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(s, pa.int64()) for s in sums), *left],
                                             ["row", "n_best", "count_sum", "pairs", "times"])

    found = stored(map_batches(aligned.select("row", "pairs", "times"), run,
                               "row long, n_best long, count_sum long, pairs array<bigint>, times array<bigint>"), "weighed")
    rare = found.where(F.size("pairs") > 0).select("row", F.inline(F.arrays_zip("pairs", "times")))
    weighed = rare.join(counts, F.col("pairs") == F.col("pair")).join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a"))
    sums = found.select("row", "n_best", "count_sum").union(weighed.select(
        "row", F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0), F.col("n") * F.col("times")))
    return (aligned.drop("pairs", "times")
            .join(sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "row").drop("row"))


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Contents of the files FIRST and SECOND of ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST), encoding="utf-8") as a, open(os.path.join(folder, SECOND), "rb") as b:
        return a.read(), b.read()


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document's tokens under two public tokenizers match, with a hash of the groups."""
    aligned = align_tokens(read_table(spark, source_dir, "documents"), *read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return weigh_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
