"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer is the composition of three parts, compiled from a model file:
the normaliser (a space becomes the mark U+2581 and one mark is put in front),
the pieces (an arc reads a piece's characters and writes its id) and the byte
fallback (an arc reads a character without a piece and writes the ids of its
UTF-8 bytes). A text's encoding is the cheapest path through its
composition with the transducer, in the tropical semiring (costs add up along
a path, the least path counts).

The models read here were built by merging pairs (BPE). For these a path is an
encoding exactly if each two neighbouring pieces are what merging makes of
their joined text; all others cost infinitely much. So the state of the
transducer is its last piece, and an arc leads only to pieces that may follow. Spaces start pieces but never
occur after another character in one, and no piece mixes letters, digits and
signs. So a text's path splits into the paths of its words, and each task
works out a frequent word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import map_batches, read_table

MARK = "▁"
MODEL = "piece_bpe_32k.model"
WORDS_KEPT = 1 << 18
NO_MERGE = float("-inf")


class PieceTransducer:
    """Encoder and decoder for the SentencePiece BPE model with the given bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        table = SentencePieceProcessor(model_proto=model)
        ids = range(table.vocab_size())
        self.bytes = {i: int(table.id_to_piece(i)[3:5], 16) for i in ids if table.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.surface = {i: table.id_to_piece(i) for i in ids
                        if not (table.is_byte(i) or table.is_control(i) or table.is_unknown(i) or table.is_unused(i))}
        self.ids = {p: i for i, p in self.surface.items()}
        self.spelled = [bytes((self.bytes[i],)) if i in self.bytes
                        else self.surface.get(i, "").replace(MARK, " ").encode() for i in ids]
        self.scores = {p: table.get_score(i) for p, i in self.ids.items()}
        self.begins = {p[:n]: p[:n] in self.ids for p in self.ids for n in range(1, len(p) + 1)}
        # Stretches that no piece crosses: letters, single digits and other signs, each with the marks in front.
        self.words = re.compile(rf"\n|{MARK}*(?:[^\W\d_¹²³]+|\d|(?:[^\w\n{MARK}]|[_¹²³])+)|{MARK}+")
        if any(self.words.fullmatch(p) is None for p in self.ids):
            raise ValueError("this model has pieces that mix letters, digits and signs")
        self.merges = lru_cache(None)(self._merges)  # an entry for each piece or character at most
        self.path = lru_cache(WORDS_KEPT)(self._path)

    def _merges(self, piece: str) -> tuple[list[str], list[str], list[float]]:
        """How merging builds a piece from its characters: the first part, the
        last part and the next merge's score, before each merge and at the end."""
        parts = list(piece)
        firsts, lasts, gains = [], [], []
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=(NO_MERGE, 0))
            firsts.append(parts[0])
            lasts.append(parts[-1])
            gains.append(best[0])
            if best[0] == NO_MERGE:
                return firsts, lasts, gains
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, left: str, right: str) -> bool:
        """Whether merging the joined text leaves just these two pieces.

        Both are built side by side, the best-scored merge first and the left one of equals;
        they stay apart if no merge across their border ever comes first."""
        _, lasts, left_gains = self.merges(left)
        firsts, _, right_gains = self.merges(right)
        i = j = 0
        while True:
            across, here, there = self.scores.get(lasts[i] + firsts[j]), left_gains[i], right_gains[j]
            if across is not None and across > here and across >= there:
                return False
            if here == there == NO_MERGE:
                return True
            if here >= there:
                i += 1
            else:
                j += 1

    def _path(self, word: str) -> tuple[int, ...]:
        """Ids on the cheapest path for one word.

        Merging has one result, so of all paths only one gets through to the
        end, and it is the cheapest. It is searched depth first, long pieces
        before short ones; a state (position, last piece) that leads nowhere
        is entered once."""
        ids, follows, length = self.ids, self.follows, len(word)
        path, choices, at = [""], [self._arcs(word, 0)], 0
        dead: set[tuple[int, str]] = set()
        while at < length:
            last = path[-1]
            while choices[-1]:
                piece = choices[-1].pop()
                if (not last or follows(last, piece)) and (at, piece) not in dead:
                    path.append(piece)
                    at += len(piece)
                    choices.append(self._arcs(word, at))
                    break
            else:
                choices.pop()
                at -= len(path.pop())
                dead.add((at, last))
        return tuple(i for piece in path[1:]
                     for i in ((ids[piece],) if piece in ids else [self.byte_ids[b] for b in piece.encode()]))

    def _arcs(self, word: str, start: int) -> list[str]:
        """Pieces that begin at ``start``, the longest last; a character without any stands for its bytes."""
        found, end, length = [], start + 1, len(word)
        while end <= length and (is_piece := self.begins.get(word[start:end])) is not None:
            if is_piece:
                found.append(word[start:end])
            end += 1
        return found or [word[start:start + 1]]

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text; an empty text has none.

        A mark U+2581 that the text itself holds is written as bytes, so that
        decoding gives it back and not a space."""
        if not text:
            return []
        own = [self.byte_ids[b] for b in MARK.encode()]
        ids: list[int] = []
        for k, part in enumerate(text.split(MARK)):
            if k:
                ids += own
            normal = part.replace(" ", MARK)
            for word in self.words.findall(normal if k else MARK + normal):
                ids += self.path(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids: the transducer read from its output side.

        Bytes that are no UTF-8 become U+FFFD; control ids give nothing."""
        return self.read_out(b"".join(map(self.spelled.__getitem__, ids)))

    @staticmethod
    def read_out(spelled: bytes) -> str:
        """Text of the joined bytes of all ids, without the mark put in front."""
        return spelled.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(1)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, once per Python worker."""
    return PieceTransducer(model)


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default MODEL in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def _with_columns(docs: DataFrame, made: dict[str, str], source: str, convert) -> DataFrame:
    """``docs`` with the columns ``made`` (name and type), or in place of them, that
    ``convert`` gives for each batch's ``source`` column."""
    rest = [c for c in docs.columns if c not in made]
    kinds = {c: docs.schema[c].dataType.simpleString() for c in rest} | made
    schema = ", ".join(f"`{c}` {kind}" for c, kind in kinds.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(i) for i in range(len(rest))]
            yield pa.RecordBatch.from_arrays([*kept, *convert(batch.column(len(rest)))], list(kinds))

    return map_batches(docs.select(*rest, F.col(source).alias("__source")), run, schema)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces",
                  restored: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of each whole text as array ``into``.

    A null text has null ids, an empty one an empty array. If ``restored`` names a
    column, it tells whether decoding the ids gives the text back, checked
    in the same pass (true for a null text)."""
    def convert(column: pa.Array) -> list[pa.Array]:
        coder = transducer(model)
        ids, ends, same = [], [0], []
        for value in column:
            found = coder.encode(value.as_py() or "")
            ids.append(np.array(found, np.int32))
            ends.append(ends[-1] + len(found))
            if restored:
                same.append(coder.decode(found) == (value.as_py() or ""))
        values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
        coded = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=column.is_null())
        return [coded, pa.array(same, pa.bool_())] if restored else [coded]

    return _with_columns(docs, {into: "array<int>"} | ({restored: "boolean"} if restored else {}), text, convert)


def decode_pieces(docs: DataFrame, model: bytes, pieces: str = "pieces", into: str = "text") -> DataFrame:
    """``docs`` with the text of each array of piece ids as column ``into``."""
    def convert(column: pa.Array) -> list[pa.Array]:
        coder = transducer(model)
        spelled = pa.array(coder.spelled, pa.binary()).take(column.values)
        joined = pc.binary_join(pa.ListArray.from_arrays(column.offsets, spelled), b"")
        return [pa.array([coder.read_out(text.as_py()) if ids.is_valid else None
                          for text, ids in zip(joined, column)], pa.string())]

    return _with_columns(docs, {into: "string"}, pieces, convert)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, read_model(), restored="restored")
    return coded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "restored")
