"""Token files: tokenised documents, compressed with a static range asymmetric numeral system.

All documents share one table of token frequencies, counted over the whole
collection. Documents are written in the order of their ids, in blocks of about a
million tokens. A block is coded on its own: token i belongs to lane i modulo
LANES, and all lanes advance together. Every CHECKPOINT steps the block notes the
lanes' states, so decoding can start there; the stretches of a block are
decoded side by side. Checksums guard each block and tie it to its table.

Blocks are rows of a Parquet table, which is how Spark commits them even if
executors are lost. The frequencies lie in a second small table beside it.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.common import byte_of_letter, map_batches, read_table, stored, texts
from keyloom.streaming.runner import fresh_dir

TOKENIZER = "word_bpe_49k.json"
END = 1
LANES = 1024
CHECKPOINT = 256  # steps between noted states
BLOCK_TOKENS = 1 << 20
SLOT_BITS = 20  # frequencies add up to 2 ** SLOT_BITS at least
LOW = np.uint64(1 << 31)  # a state lies from LOW to below LOW << 32
WORD = np.uint64(32)
HEADER = struct.Struct("<4sIQQII")  # mark, table checksum, tokens, words, steps, checkpoints
WORDS_KEPT, LONGEST_KEPT = 1 << 19, 50
PLAIN = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")  # letters, then signs other than apostrophes
LETTERS = {byte: letter for letter, byte in byte_of_letter().items()}


def share_slots(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that add up to a power of two,
    at least one for every id that occurs."""
    used = counts > 0
    slots = 1 << max(SLOT_BITS, int(used.sum()).bit_length() + 1)
    shares = np.maximum(np.floor(counts * (slots / max(1, counts.sum()))), used).astype(np.int64)
    excess = int(shares.sum()) - slots
    for i in np.argsort(-shares, kind="stable"):
        if excess <= 0:
            shares[i] -= excess  # what rounding down left over
            break
        taken = min(excess, int(shares[i]) // 2)
        shares[i] -= taken
        excess -= taken
    return shares


class RangeCoder:
    """Encoder and decoder for blocks of ids with the given frequencies."""

    def __init__(self, shares: np.ndarray):
        self.checksum = crc32(shares.astype("<i8").tobytes())
        self.bits = np.uint64(int(shares.sum()).bit_length() - 1)
        self.shares = shares.astype(np.uint64)
        self.first = (np.cumsum(shares) - shares).astype(np.uint64)
        self.ids = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)
        self.filler = int(np.argmax(shares))

    def encode(self, ids: np.ndarray) -> bytes:
        steps = -(-len(ids) // LANES)
        rows = np.full(steps * LANES, self.filler, np.uint32)
        rows[:len(ids)] = ids
        rows = rows.reshape(steps, LANES)
        state = np.full(LANES, LOW)
        written: list[np.ndarray] = []
        points: list[tuple[int, np.ndarray]] = []
        total = 0
        # What is decoded first is encoded last.
        for step in range(steps - 1, -1, -1):
            share = self.shares[rows[step]]
            full = state >= share << (np.uint64(63) - self.bits)
            written.append(state[full].astype(np.uint32))  # the lower half
            total += len(written[-1])
            state = np.where(full, state >> WORD, state)
            whole, rest = np.divmod(state, share)
            state = (whole << self.bits) + rest + self.first[rows[step]]
            if step % CHECKPOINT == 0:
                points.append((total, state))
        points.reverse()
        written.reverse()
        data = b"".join([
            HEADER.pack(b"RANS", self.checksum, len(ids), total, steps, len(points)),
            np.array([total - after for after, _ in points], "<u8").tobytes(),
            *[state.astype("<u8").tobytes() for _, state in points], *[words.astype("<u4").tobytes() for words in written]])
        return data + struct.pack("<I", crc32(data))

    def decode(self, data: bytes) -> np.ndarray:
        mark, table, count, total, steps, points = HEADER.unpack_from(data)
        if mark != b"RANS" or crc32(data[:-4]) != struct.unpack("<I", data[-4:])[0]:
            raise ValueError("damaged token block")
        if table != self.checksum:
            raise ValueError("this token block was written with other frequencies")
        at = np.frombuffer(data, "<u8", points, HEADER.size).astype(np.int64)
        states = np.frombuffer(data, "<u8", points * LANES, HEADER.size + 8 * points).astype(np.uint64).reshape(points, LANES)
        words = np.frombuffer(data, "<u4", total, len(data) - 4 - 4 * total).astype(np.uint64)
        out = np.empty((steps, LANES), np.uint32)
        mask = (np.uint64(1) << self.bits) - np.uint64(1)
        for step in range(min(CHECKPOINT, steps)):
            live = -(-(steps - step) // CHECKPOINT)  # all stretches but perhaps the last
            slot = states[:live] & mask
            ids = self.ids[slot]
            out[step::CHECKPOINT] = ids
            state = self.shares[ids] * (states[:live] >> self.bits) + slot - self.first[ids]
            low = state < LOW
            place = np.cumsum(low, axis=1)
            state[low] = state[low] << WORD | words[(at[:live, None] + place - 1)[low]]
            at[:live] += place[:, -1]
            states[:live] = state
        return out.reshape(-1)[:count]


class WordIds(dict):
    """Ids of each word as little-endian integers, from a tokenizer that drops white space.

    Such a tokenizer never joins what white space parts, so a text's ids are
    those of its words. Frequent words are looked up; long ones aren't kept. If the tokenizer lower-cases
    texts and parts letters from signs, Western letters with signs behind them go straight to its vocabulary model."""

    def __init__(self, tokenizer: str, kind: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer), kind
        self.model = self.tokenizer.model
        self.direct = all(self.of_parts(*PLAIN.fullmatch(w.lower()).groups()) == self.encode(w) for w in ("Word", "iT,", "It.", "a-)", "...", "Über,"))

    def encode(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def of_parts(self, *parts: str) -> list[int]:
        return [token.id for part in parts if part for token in self.model.tokenize(part.encode().decode("latin-1").translate(LETTERS))]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = self.direct and PLAIN.fullmatch(text.lower())
        found = np.array(self.of_parts(*plain.groups()) if plain else self.encode(text), self.kind).tobytes()
        if len(word) <= LONGEST_KEPT and len(self) < WORDS_KEPT:
            self[word] = found
        return found


@lru_cache(1)
def word_ids(tokenizer: str, kind: str) -> WordIds:
    """The tokenizer's word table, once per Python worker."""
    return WordIds(tokenizer, kind)


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file; by default TOKENIZER in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def id_type(tokenizer: str, end: int) -> tuple[int, str]:
    """Number of ids, and the smallest integer type that holds them."""
    made = json.loads(tokenizer)
    size = 1 + max([end, *made["model"]["vocab"].values(), *(t["id"] for t in made.get("added_tokens", []))])
    return size, "<u2" if size <= 1 << 16 else "<u4"


def tokenised(docs: DataFrame, tokenizer: str, end: int = END) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, integers of :func:`id_type`) of every document's
    whole text, with the id ``end`` after each. A null text is an empty one."""
    kind = id_type(tokenizer, end)[1]
    last = np.array([end], kind).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer, kind)
        for batch in batches:
            ids = [b"".join(map(known.__getitem__, text.split())) + last for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")), run, f"doc_id {key}, ids binary")


def token_counts(tokens: DataFrame, size: int, kind: str) -> np.ndarray:
    """How often each of ``size`` ids occurs. Each task sends one row per id at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            sums += np.bincount(np.frombuffer(b"".join(texts(batch, "ids")), kind), minlength=size)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["id", "n"])

    found = map_batches(tokens.select("ids"), run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["id"].astype(int)] = found["n"]
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = END, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write every document's ids to ``path``, in ascending order of ``doc_id``.

    A null ``doc_id`` comes first; rows of one id are ordered by their ids' hash. Blocks end
    with a document, so a very long text makes a longer block. Other columns
    than ``doc_id`` and ``text`` aren't written."""
    size, kind = id_type(tokenizer, end)
    tokens = stored(tokenised(docs, tokenizer, end), "tokens")
    shares = share_slots(token_counts(tokens, size, kind))
    spark = docs.sparkSession
    spark.createDataFrame([(shares.astype("<i8").tobytes(),)], "shares binary").write.parquet(os.path.join(path, "frequencies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = RangeCoder(shares), TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        ids: list[bytes] = []
        gathered = 0

        def block() -> pa.RecordBatch:
            lengths = [len(i) // np.dtype(kind).itemsize for i in ids]
            held = pa.concat_arrays(keys)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.ListArray.from_arrays([0, len(held)], held),
                pa.array([lengths], pa.list_(pa.int64())), pa.array([coder.encode(np.frombuffer(b"".join(ids), kind))], pa.binary()),
            ], ["part", "start", "doc_ids", "lengths", "data"])

        for batch in batches:
            for row, found in enumerate(texts(batch, "ids")):
                keys.append(batch.column(0).slice(row, 1))
                ids.append(found)
                gathered += len(found) // np.dtype(kind).itemsize
                if gathered >= block_tokens:
                    yield block()
                    start += gathered
                    keys, ids, gathered = [], [], 0
        if ids:
            yield block()

    key = docs.schema["doc_id"].dataType.simpleString()
    (map_batches(tokens.orderBy("doc_id", F.xxhash64("ids")), run,
                 f"part int, start long, doc_ids array<{key}>, lengths array<bigint>, data binary")
     .write.parquet(os.path.join(path, "blocks")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary, little-endian
    unsigned 32-bit integers, with the end id) of every document at ``path``.

    Blocks are decoded in any order. Where each writing task's documents start
    takes one row per task."""
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    shares = np.frombuffer(spark.read.parquet(os.path.join(path, "frequencies")).first()["shares"], "<i8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(shares)
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch.column(3)[row].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = coder.decode(batch.column(4)[row].as_py()).astype("<u4")
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int64)
                held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), batch.column(0)[row].as_py(), np.int32)), batch.column(2)[row].values,
                    pa.array(ends - lengths + batch.column(1)[row].as_py()), held.cast(pa.binary()),
                ], ["part", "doc_id", "start", "ids"])

    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    found = map_batches(blocks.select("part", "start", "doc_ids", "lengths", "data"), run,
                        f"part int, doc_id {key}, start long, ids binary")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from token files."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), read_tokenizer(), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
