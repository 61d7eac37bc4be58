"""Language-model scoring with a subword lattice.

The pieces of an existing vocabulary span a lattice over a word: every path
from its start to its end is a segmentation. The probability of the word is
the sum over all of them, by a forward recursion in log space. Piece
probabilities start from the vocabulary's own scores and are re-estimated on
the training text by one round of expectation maximisation. One more arc spans the whole word,
with the word's training frequency; the weight of the piece arcs is the share
of the training text that words seen once make up, which estimates how often
an unseen word comes.

Texts keep to one language, so word frequencies are learned per language. A
document's probability is the sum over the languages of the language's share
of the training texts times the product of its words' probabilities there;
the document's own language label isn't used.

Most words occur in few languages. So a word has one probability for all
languages that lack it, and a gain over that for each language that has it;
sums over these gains cost what the words have, however many languages there are.

Words are counted and scored as a distributed table. Frequent words, at most
HEAD of them by construction, are also sent to all tasks, so that only rare
words of a document have to be joined with the table.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import map_batches, part_of, read_table, stored, texts

VOCABULARY = "piece_bpe_32k.model"
HEAD = 200_000
CHUNK = 20_000
MARK = "▁"
END = b"\n"  # stands for the end of a text; no word holds white space
NEVER = -1e30
STRANGE = -18.0  # natural log probability of a character that is no piece
SHARED = 0.05
MAX_LANGUAGES = 4096  # more than these are dealt into as many groups by hash
HELD_WORDS = 1 << 18


def vocabulary(model: bytes) -> tuple[list[str], np.ndarray]:
    """Pieces of a SentencePiece model and log probabilities from their scores.

    Scores of merged vocabularies are negative ranks; by Zipf's law the
    probability falls with the rank. Marks come only in front of a piece."""
    from sentencepiece import SentencePieceProcessor

    table = SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(table.vocab_size()) if not (table.is_byte(i) or table.is_control(i) or table.is_unknown(i))]
    weight = 1 / (10 - np.array([table.get_score(i) for i in ids]))
    return [table.id_to_piece(i) for i in ids], np.log(weight / weight.sum())


class Lattice:
    """Lattices of many words at once, grouped by length."""

    def __init__(self, pieces: list[str], logs: np.ndarray):
        self.index = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        self.logs = np.append(logs, [NEVER, STRANGE])  # no piece; a character without a piece

    def groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, list[str]]]:
        """Positions and marked texts of the words of each length."""
        spelled = [MARK + w.decode("utf-8", "replace") for w in words]
        by_length = defaultdict(list)
        for i, word in enumerate(spelled):
            by_length[len(word)].append(i)
        for found in by_length.values():
            yield np.array(found), [spelled[i] for i in found]

    def arcs(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, piece index of each word) for every stretch that is a piece of some word."""
        none, strange, get = len(self.logs) - 2, len(self.logs) - 1, self.index.get
        for end in range(1, len(words[0]) + 1):
            for start in range(max(0, end - self.longest), end):
                other = strange if end - start == 1 else none
                yield start, end, np.fromiter((get(w[start:end], other) for w in words), np.int64, len(words))

    def forward(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, summed over its segmentations."""
        found = np.zeros(len(words))
        for where, group in self.groups(words):
            reached = np.full((len(group[0]) + 1, len(group)), NEVER)
            reached[0] = 0
            for start, end, piece in self.arcs(group):
                reached[end] = np.logaddexp(reached[end], reached[start] + self.logs[piece])
            found[where] = reached[-1]
        return found

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of every piece in words that occur ``counts`` times."""
        uses = np.zeros(len(self.logs))
        for where, group in self.groups(words):
            arcs = list(self.arcs(group))
            ahead = np.full((len(group[0]) + 1, len(group)), NEVER)
            behind = ahead.copy()
            ahead[0] = behind[-1] = 0
            for start, end, piece in arcs:
                ahead[end] = np.logaddexp(ahead[end], ahead[start] + self.logs[piece])
            for start, end, piece in sorted(arcs, key=lambda a: -a[0]):
                behind[start] = np.logaddexp(behind[start], behind[end] + self.logs[piece])
            for start, end, piece in arcs:
                share = np.exp(ahead[start] + self.logs[piece] + behind[end] - ahead[-1])
                uses += np.bincount(piece, share * counts[where], len(uses))
        return uses


def count_words(docs: DataFrame) -> DataFrame:
    """Words of lower-cased texts, ends included: ``n_all`` (occurrences), ``n`` (in training rows) and, for
    each language with training rows that have the word, ``kinds`` (its number) and ``counts``.

    ``docs`` has ``text`` (bytes) and ``kind``: the language's number, or null if the row is not for training."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int | None, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for kind, found in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array([kind] * len(found), pa.int32()),
                                                  pa.array(list(found.values()), pa.int64())], ["word", "kind", "n"])
            seen.clear()

        for batch in batches:
            for text, kind in zip(texts(batch), batch.column(1).to_pylist()):
                seen[kind].update(text.lower().split())
                seen[kind][END] += 1
            if sum(map(len, seen.values())) > HELD_WORDS:
                yield from counted()
        yield from counted()

    # One shuffle by word serves both aggregates; tasks have added up their own counts.
    by_kind = map_batches(docs, run, "word binary, kind int, n long").repartition("word").groupBy("word", "kind").agg(F.sum("n").alias("n"))
    own = F.col("own")
    return (by_kind.groupBy("word").agg(F.sum("n").alias("n_all"), F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("n"),
                                        F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("kind", "n"))).alias("own"))
            .select("word", "n_all", F.coalesce("n", F.lit(0)).alias("n"), own["kind"].alias("kinds"), own["n"].alias("counts")))


def fit_pieces(words: DataFrame, pieces: list[str], logs: np.ndarray) -> np.ndarray:
    """Log probabilities of the pieces after one round of expectation maximisation over ``words``."""
    start = words.sparkSession.sparkContext.broadcast((pieces, logs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*start.value)
        uses = np.zeros(len(lattice.logs))
        for batch in batches:
            for part in (batch.slice(i, CHUNK) for i in range(0, batch.num_rows, CHUNK)):
                uses += lattice.expected(part.column(0).to_pylist(), part.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pieces))), pa.array(uses[:len(pieces)])], ["piece", "uses"])

    found = (map_batches(words.where("n > 0").select("word", "n"), run, "piece long, uses double")
             .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
    uses = np.full(len(pieces), 0.01)
    uses[found["piece"].astype(int)] += found["uses"]
    return np.log(uses / uses.sum())


def score_words(words: DataFrame, pieces: list[str], logs: np.ndarray, totals: np.ndarray, unseen: float) -> DataFrame:
    """``word``, ``n``, ``p`` (log10 probability in a language that lacks the word) and, for each of its ``kinds``, the ``gains`` over that.

    A language's own frequencies, out of ``totals`` of its words, are mixed with those of all languages (SHARED) and
    with the lattice's probability (``unseen``)."""
    model = words.sparkSession.sparkContext.broadcast((pieces, logs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*model.value)
        for batch in batches:
            for part in (batch.slice(i, CHUNK) for i in range(0, batch.num_rows, CHUNK)):
                rare = np.log(unseen) + lattice.forward(part.column(0).to_pylist())
                often = SHARED * part.column(1).to_numpy() / max(1, totals.sum())
                sizes = pc.list_value_length(part.column(2)).to_numpy()
                word = np.repeat(np.arange(len(sizes)), sizes)
                kinds = part.column(2).flatten()
                own = (1 - SHARED) * part.column(3).flatten().to_numpy() / totals[kinds.to_numpy()]
                with np.errstate(divide="ignore"):  # a word that training lacks has the lattice's part alone
                    p = np.logaddexp(np.log((1 - unseen) * often), rare)
                gains = np.logaddexp(np.log((1 - unseen) * (own + often[word])), rare[word]) - p[word]
                ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(p / np.log(10)), pa.ListArray.from_arrays(ends, kinds),
                     pa.ListArray.from_arrays(ends, pa.array(gains / np.log(10)))], ["word", "n", "p", "kinds", "gains"])

    return map_batches(words.select("word", "n", "kinds", "counts"), run, "word binary, n long, p double, kinds array<int>, gains array<double>")


def language_numbers(docs: DataFrame) -> Column:
    """A number for each language that training rows have; null is the same as an empty name."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    names = sorted(r[0] for r in docs.where("train").select(lang).distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(names) > MAX_LANGUAGES:
        return F.pmod(F.xxhash64(lang), F.lit(MAX_LANGUAGES)).cast("int")
    return (F.array_position(F.lit(names), lang) - 1).cast("int") if names else F.lit(0)


def score_documents(docs: DataFrame, model: bytes, head: int = HEAD) -> DataFrame:
    """Log10 probabilities of all rows of ``docs`` (``doc_id``, ``text``, ``lang``, ``train``).

    The model learns from rows with a true ``train``. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with 0.5 added) and
    ``score`` (this model). A null text is an empty one: it has only its end.
    Rows that repeat are scored one by one. Without training rows all words
    are unseen. Every language has frequencies of its own, and so have rows without one."""
    learned = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.when(F.col("train"), language_numbers(docs)).alias("kind"))

    words = stored(count_words(learned.select("text", "kind")), "words")
    sums = words.agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"), F.count_if(F.expr("n > 0")).alias("distinct"),
                     F.count_if(F.expr("n = 1")).alias("once")).first()
    total, once = int(sums["n"] or 0), int(sums["once"])
    unseen = min(0.5, max(once, 1) / total) if total else 1.0
    sizes = (words.select(F.expr("word = X'0A'").alias("end"), F.inline(F.arrays_zip("kinds", "counts"))).groupBy("kinds")
             .agg(F.sum("counts").alias("words"), F.sum(F.when(F.col("end"), F.col("counts"))).alias("docs")).collect())
    totals, ends = np.ones((2, max((r["kinds"] for r in sizes), default=0) + 1))
    for r in sizes:
        totals[r["kinds"]], ends[r["kinds"]] = r["words"], r["docs"]
    prior = ends / ends.sum()
    pieces, logs = vocabulary(model)
    words_scored = stored(score_words(words, pieces, fit_pieces(words, pieces, logs), totals, unseen), "word-scores")
    floor = total + 0.5 * (int(sums["distinct"]) + 1)
    # Fewer than ``head`` words can each make up more than this part of all tokens.
    frequent = (words.where(F.col("n_all") > int(sums["n_all"] or 0) / head).select("word")
                .join(words_scored, "word").toPandas())
    place = {bytes(w): i for i, w in enumerate(frequent["word"])}
    counts = frequent["n"].to_numpy(np.int64)
    table = np.column_stack([counts > 0, np.log10((counts + 0.5) / floor), frequent["p"].to_numpy(float)])
    first = np.append(0, np.cumsum([len(k) for k in frequent["kinds"]], dtype=np.int64))
    kinds = np.concatenate([np.zeros(0, np.int64), *frequent["kinds"]]).astype(np.int64)
    gains = np.concatenate([np.zeros(0), *frequent["gains"]])
    known = docs.sparkSession.sparkContext.broadcast((place, table, first, kinds, gains))

    sums_of = ["n_known", "base_score", "p"]
    names = ["row", "doc_id", "word", "times", "n_tokens", *sums_of, "kind", "gain"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, table, first, kinds, gains = known.value
        for batch in batches:
            rare: tuple[list, list, list] = ([], [], [])
            gained: tuple[list, list, list] = ([], [], [])
            sizes, found = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, table.shape[1]))
            for row, (number, text) in enumerate(zip(batch.column(0).to_pylist(), texts(batch))):
                counted = Counter(text.lower().split())
                counted[END] = 1
                sizes[row] = counted.total()
                at, times = [], []
                for word, n in counted.items():
                    if (i := place.get(word)) is None:
                        rare[0].append(number)
                        rare[1].append(word)
                        rare[2].append(n)
                    else:
                        at.append(i)
                        times.append(n)
                if at:
                    at, times = np.array(at), np.array(times)
                    found[row] = times @ table[at]
                    # All entries of the words' lists of languages, one list after the other.
                    lengths = first[at + 1] - first[at]
                    entries = np.repeat(first[at + 1] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
                    by_kind = np.bincount(kinds[entries], gains[entries] * np.repeat(times, lengths))
                    here = np.flatnonzero(by_kind)
                    gained[0].append(np.full(len(here), number))
                    gained[1].append(here)
                    gained[2].append(by_kind[here])

            def rows(numbers, count: int, **columns) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), *(
                    pa.array(columns[c], schema.field(c).type) if c in columns else pa.nulls(count, schema.field(c).type) for c in names[1:])], names)

            schema = pa.schema([("row", pa.int64()), ("doc_id", batch.column(1).type), ("word", pa.binary()), ("times", pa.int64()), ("n_tokens", pa.int64()),
                                *((c, pa.float64()) for c in sums_of), ("kind", pa.int32()), ("gain", pa.float64())])
            yield rows(batch.column(0), len(sizes), doc_id=batch.column(1), n_tokens=sizes, **{c: found[:, i] for i, c in enumerate(sums_of)})
            yield rows(rare[0], len(rare[0]), word=rare[1], times=rare[2])
            if gained[0]:
                numbers, here, by_kind = map(np.concatenate, gained)
                yield rows(numbers, len(numbers), kind=here, gain=by_kind)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = stored(map_batches(
        learned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), run,
        f"row long, doc_id {id_type}, word binary, times long, n_tokens long, " + ", ".join(f"{c} double" for c in sums_of)
        + ", kind int, gain double"), "document-parts")
    # A word's first language, or its only row if it has none, carries what doesn't depend on the language.
    once_only = F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("times")).otherwise(0)
    rare = (parts.where("word is not null").select("row", "word", "times").join(words_scored, "word")
            .select("row", "times", "n", "p", F.posexplode_outer(F.arrays_zip("kinds", "gains")).alias("pos", "own"))
            .select("row", F.when(F.col("n") > 0, once_only).otherwise(0).cast("double").alias("n_known"),
                    (once_only * F.log10((F.col("n") + 0.5) / floor)).alias("base_score"), (once_only * F.col("p")).alias("p"),
                    F.col("own")["kinds"].alias("kind"), (F.col("times") * F.col("own")["gains"]).alias("gain")))
    totalled = [F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", *sums_of)]]
    by_kind = (parts.where("word is null").drop("word", "times").unionByName(rare, allowMissingColumns=True)
               .groupBy("row", "kind").agg(*totalled, F.sum("gain").alias("gain")))
    share = F.get(F.lit(prior.tolist()), F.col("kind"))
    scores = by_kind.groupBy("row").agg(*totalled, F.collect_list(F.when(
        F.col("kind").isNotNull(), F.struct((F.col("gain") + F.log10(share)).alias("log"), share.alias("share")))).alias("own"))
    # Languages that have none of the words share one probability, that of ``p``.
    most = F.greatest(F.lit(0.0), F.array_max(F.col("own")["log"]))
    others = F.greatest(F.lit(0.0), 1 - F.aggregate("own", F.lit(0.0), lambda a, k: a + k["share"])) * F.pow(F.lit(10.0), -most)
    score = F.col("p") + most + F.log10(F.aggregate("own", others, lambda a, k: a + F.pow(F.lit(10.0), k["log"] - most)))
    return scores.select("doc_id", "n_tokens", F.round("n_known").cast("long").alias("n_known"),
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", score.alias("score"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document, learned from documents outside the held-out fold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        model = file.read()
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(part_of("doc_id", 5) == 1, F.lit(False))
    scores = score_documents(docs.select("doc_id", "text", "lang", (~held_out).alias("train")), model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
