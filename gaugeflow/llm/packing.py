"""Best-fit packing of tokenized documents into sequences of a fixed length.

The packing is planned over the histogram of piece lengths, never over the pieces
themselves: the plan's size depends on the sequence length alone.  Each piece then
finds its place by joining the plan on its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.order import running_total, spread_for
from gaugeflow.llm.storage import stored

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOT_SCHEMA = "length long, first_rank long, n_ranks long, per_sequence long, first_sequence long, first_offset long"


PUNCTUATION = string.punctuation.replace("'", "").encode()
#: The printable stand-ins that byte-level vocabularies use for the 256 byte values.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SIGNS = {b: b if b in _PRINTABLE else 256 + _OTHERS.index(b) for b in range(256)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian unsigned 32-bit bytes.

    The vocabulary drops white space and never joins across it, so a text's ids are
    those of its words in turn.  The memo is emptied at ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.pieces = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        stem = word.rstrip(PUNCTUATION)
        letters = stem.decode().lower()
        # Letters below U+0300 need no normalizing once they are lower-cased, and a run of them
        # is one pre-token, as is the punctuation after it.
        if letters.isalpha() and max(letters) < "\u0300":
            signs = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_SIGNS)
            found = packed([t.id for t in self.pieces(signs)])
            if stem != word:
                found += self[word[len(stem):]]
        else:
            found = packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = found
        return found


_WORDS: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    """One memo for each worker process and vocabulary."""
    if path not in _WORDS:
        _WORDS[path] = WordIds(path)
    return _WORDS[path]


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row for each piece of each document, in ``doc_id`` and ``text``.

    A document is its token ids followed by ``end_id``; only documents longer than
    ``capacity`` are cut, into pieces of ``capacity`` ids and a shorter last one.
    A null or empty text is ``end_id`` alone.  ``ids_crc32`` is the unsigned CRC-32 of
    the ids as little-endian unsigned 32-bit integers.  The vocabulary file must be
    readable under the same path by every executor.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end, step = packed([end_id]), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ids = b"".join([*map(words.__getitem__, text.encode().split()), end])
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: where the pieces of each length go.

    Sequences filled alike are held as one run of sequence numbers.  A slot row says
    that ranks ``first_rank`` onward of a length fill ``per_sequence`` places each in
    the sequences from ``first_sequence`` on, starting at ``first_offset``.  A run's
    free space at least halves with every visit, so the plan has at most about
    ``capacity * log2(capacity)`` rows for any number of pieces.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    spaces: list[int] = []  # the free spaces that occur, ascending
    runs: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def give(space: int, first: int, n: int) -> None:
        if space and n:
            if space not in runs:
                insort(spaces, space)
            runs.setdefault(space, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, n = runs[space].pop()
                if not runs[space]:
                    del runs[space], spaces[at]
            else:
                space, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = space // length
            full = min(n, left // each)
            rest = min(left - full * each, each) if full < n else 0
            for per, start, many in ((each, first, full), (rest, first + full, 1)):
                if per and many:
                    slots.append((length, rank, per * many, per, start, capacity - space))
                    give(space - per * length, start, many)
                    rank, left = rank + per * many, left - per * many
            used = full + bool(rest)
            give(space, first + used, n - used)
    return slots


def pack(pieces: DataFrame, capacity: int = 4096, ids: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0.  ``ids`` orders the rows; rows
    equal in all of ``ids`` are interchangeable and still get places of their own.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    slots = spark.createDataFrame(plan_slots(counts, capacity), SLOT_SCHEMA).withColumnRenamed("length", "slot_length")
    ranked = running_total(
        pieces, ["length"], F.xxhash64(*ids), list(ids), F.lit(1), spread_for(sum(counts.values())), "_rank"
    )
    nth = F.col("_rank") - F.col("first_rank")
    return ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length")) & (nth >= 0) & (nth < F.col("n_ranks")),
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096) -> DataFrame:
    """Tokenize ``docs`` and pack their pieces; one row for each piece with its place."""
    return pack(stored(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)
