"""Byte-level BPE in SQL: recursive DuckDB queries encode distinct pieces, ordered aggregation decodes ids."""

from __future__ import annotations

import base64
import functools
import heapq

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from keelson.llm.staging import map_text

REMEMBERED_PIECES = 700_000  # about 150 MB for each Python worker
PIECES_PER_QUERY = 40_000
IDS_PER_QUERY = 500_000  # decoded at a time
PIECE_BYTES = 1 << 23  # of the longest piece whose byte positions the encoding query can hold
DUCKDB_MEMORY = "300MB"  # beyond it, a query spills to the worker's own temporary folder

# Each row is a token at its byte position in a piece. ``best`` packs the rank of the pair to contract next, its
# position and the position of its right half: the least is the leftmost pair of the least rank. It is -1 before the
# first look at a piece, and null at the piece's fixpoint. ``following`` packs the next row's piece, token and
# position, so that one sort by one number finds every token's right neighbour.
ENCODE_SQL = """
WITH RECURSIVE states(piece, pos, token, best) AS (
    SELECT piece, pos, token, (-1)::BIGINT FROM piece_bytes
  UNION ALL (
    WITH contracted AS (
        SELECT piece, pos, CASE WHEN pos = (best >> 23) & 8388607 AND best >= 0 THEN best >> 46 ELSE token END AS token
        FROM states WHERE best IS NOT NULL AND (best < 0 OR pos <> best & 8388607)
    ), neighbours AS (
        SELECT piece, pos, token,
               lead((piece << 40) | (token << 23) | pos) OVER (ORDER BY (piece << 23) | pos) AS following
        FROM contracted
    ), least AS (
        SELECT piece, min((merged << 46) | (pos << 23) | (following & 8388607)) AS best
        FROM neighbours JOIN merges ON pair = (token << 17) | ((following >> 23) & 131071)
        WHERE following >> 40 = piece GROUP BY piece
    )
    SELECT piece, pos, token, least.best FROM neighbours LEFT JOIN least USING (piece)
  )
)
SELECT piece, list(token::INTEGER ORDER BY pos) AS ids FROM states WHERE best IS NULL GROUP BY piece ORDER BY piece
"""
DECODE_SQL = """
SELECT string_agg(hex, '' ORDER BY pos) AS hex
FROM encoded JOIN vocabulary USING (token) GROUP BY doc ORDER BY doc
"""


class ByteCoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file and the split pattern that belongs to it."""

    def __init__(self, path: str, pattern: str):
        import duckdb
        import regex

        system, place = fs.FileSystem.from_uri(path)
        lines = system.open_input_stream(place).read().split(b"\n")
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
        merges = [
            (ranks[token[:cut]] << 17 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": DUCKDB_MEMORY})
        merge_table = pa.table([pa.array(c, pa.int64()) for c in zip(*merges)], ["pair", "merged"])
        names = pa.table([pa.array(ranks.values(), pa.int32()), [t.hex() for t in ranks]], ["token", "hex"])
        self.db.register("given_merges", merge_table)
        self.db.register("given_names", names)
        self.db.execute("CREATE TABLE merges AS FROM given_merges; CREATE TABLE vocabulary AS FROM given_names")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers in a row."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        pieces = [self.split(text) for text in texts]
        new = list({p for found in pieces for p in found if p not in self.known})
        long = {p for p in new if 4 * len(p) > PIECE_BYTES and len(p.encode()) > PIECE_BYTES}
        if long:
            self.known.update((p, self._encode_long(p.encode())) for p in long)
            new = [p for p in new if p not in long]
        for start in range(0, len(new), PIECES_PER_QUERY):
            part = new[start : start + PIECES_PER_QUERY]
            self.known.update(zip(part, self._encode_pieces([p.encode() for p in part])))
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.array([len(p) for p in pieces])
        rows = np.repeat(np.arange(len(pieces)), sizes)
        tokens = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        places = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
        self.db.register("piece_bytes", pa.table([rows, places, tokens], ["piece", "pos", "token"]))
        ids = self.db.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        flat, ends = ids.values.to_numpy().astype("<i4").tobytes(), (ids.offsets.to_numpy().astype(np.int64) * 4).tolist()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    @functools.cached_property
    def _merged_by(self) -> dict[int, int]:
        return dict(self.db.sql("FROM merges").fetchall())

    def _encode_long(self, piece: bytes) -> bytes:
        """The ids of one piece of any length: a heap gives the leftmost pair of the least rank."""
        merged_by = self._merged_by.get
        tokens = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        end = len(tokens)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))

        def pair(at: int) -> int | None:
            gone = at < 0 or tokens[at] < 0 or after[at] == end
            return None if gone else merged_by(tokens[at] << 17 | tokens[after[at]])

        heap = [merged << 40 | at for at in range(end) if (merged := pair(at)) is not None]
        heapq.heapify(heap)
        while heap:
            merged, at = divmod(heapq.heappop(heap), 1 << 40)
            if pair(at) != merged:  # a neighbour was contracted since
                continue
            right = after[at]
            tokens[at], tokens[right], after[at] = merged, -1, after[right]
            if after[at] < end:
                before[after[at]] = at
            for changed in (before[at], at):
                if (merged := pair(changed)) is not None:
                    heapq.heappush(heap, merged << 40 | changed)
        return np.array([t for t in tokens if t >= 0], "<i4").tobytes()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each document, whose ids are ``ids[offsets[i]:offsets[i + 1]]``."""
        if len(offsets) == 2 and len(ids) > IDS_PER_QUERY:  # a very long text is a block of its own
            parts = (ids[at : at + IDS_PER_QUERY] for at in range(0, len(ids), IDS_PER_QUERY))
            return [b"".join(self.decode(part, np.array([0, len(part)]))[0] for part in parts)]
        sizes = np.diff(offsets)
        docs = np.repeat(np.arange(len(sizes)), sizes)
        self.db.register("encoded", pa.table([docs, np.arange(len(docs)), ids], ["doc", "pos", "token"]))
        found = iter(self.db.sql(DECODE_SQL).fetchall())
        return [bytes.fromhex(next(found)[0]) if size else b"" for size in sizes.tolist()]


@functools.lru_cache(maxsize=1)
def byte_coder(path: str, pattern: str) -> ByteCoder:
    """One coder for each worker process, shared by the tasks that it runs."""
    return ByteCoder(path, pattern)


def encode_and_decode(docs: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """Encodes every whole text and decodes its ids again: doc_id, ids (array of int), decoded (binary).

    Special tokens' names are ordinary text. Null and empty texts have no ids.
    Rows that repeat a doc_id are encoded one by one; an empty table gives an
    empty result. Pieces of more than ``PIECE_BYTES`` are encoded one by one, outside the query.
    """

    def code(block: pa.RecordBatch) -> pa.RecordBatch:
        coder = byte_coder(ranks_path, pattern)
        encoded = coder.encode(block.column(1).to_pylist())
        offsets = np.concatenate(([0], np.cumsum([len(e) // 4 for e in encoded])))
        ids = np.frombuffer(b"".join(encoded), "<i4")
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
        decoded = pa.array(coder.decode(ids, offsets), pa.binary())
        return pa.RecordBatch.from_arrays([block.column(0), lists, decoded], ["doc_id", "ids", "decoded"])

    return map_text(docs, code, "doc_id long, ids array<int>, decoded binary")
