"""Packs tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import map_text, stage
from keelson.llm.word_ids import word_encoder
from keelson.session import ship_package

SEQUENCE_TOKENS = 4096
OPEN_BINS = 16_384
SEQUENCES_PER_TASK = 8_192  # below OPEN_BINS, so that long pieces first rarely closes a bin early


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encodes whole texts and cuts only those with more than ``length`` ids.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32. A null or empty text is one piece that holds the end id.
    """

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, ids in zip(block.column(0).to_pylist(), word_encoder(tokenizer_path).encode_block(block.column(1))):
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at : at + 4 * length]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return map_text(docs, cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """Best fit over a fixed number of open bins, found through a bitset keyed by free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.levels = 0  # bit f is set while some open bin has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes ``length`` tokens with the least space left over, and the place inside it."""
        fitting = self.levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.levels & -self.levels).bit_length() - 1)  # the fullest closes
            free, number = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.levels |= 1 << left
            self.open += 1
        return number, self.capacity - free

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.levels &= ~(1 << free)
        self.open -= 1
        return number


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Adds sequence_id and offset: pieces of at most ``capacity`` tokens share sequences without gaps.

    ``pieces`` needs a ``length`` column from 1 to ``capacity`` and is read
    twice, so it should be a stored table. Each task packs about
    ``SEQUENCES_PER_TASK`` sequences, long pieces first, through bounded-space
    best fit; short pieces then fill what the long ones left. An empty table
    gives an empty result.
    """
    ship_package(pieces.sparkSession)
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + tokens // (capacity * SEQUENCES_PER_TASK)
    at = pieces.columns.index("length")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = np.array([bins.place(n) for n in batch.column(at).to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.repartition(tasks)
        .sortWithinPartitions(F.desc("length"))
        .mapInArrow(pack, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens: one row per piece."""
    return pack_pieces(stage(token_pieces(docs, tokenizer_path, capacity), "token-pieces"), capacity)
