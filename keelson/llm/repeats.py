"""Removes passages that occur earlier in the corpus, found through longest-previous-factor arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.staging import map_text, stage, text_blocks
from keelson.llm.text_arrays import mix, span_hashes, text_buffer
from keelson.session import ship_package

PASSAGE = 100  # bytes of the shortest passage that counts as a repeat
GRAM = 32  # bytes of the n-grams that choose where equal passages meet
COMMON = 2_000  # an anchor with more than one in COMMON of all segments is common; there are fewer than COMMON of them
HELD_BYTES = 16 << 20  # text, or segments, that a task compares at a time
SORTED_BYTES = 4 << 20  # text that a task puts into one suffix order, which takes some 60 times its size
HASHED_WINDOWS = 1 << 20  # windows that a task compares at a time where one anchor has more text than that
SEGMENT = "anchor long, content long, doc_id long, low int, high int"
_NAMES = ["anchor", "content", "doc_id", "low", "high"]


def segments(block: pa.RecordBatch, common: np.ndarray) -> np.ndarray:
    """Cuts each text's windows of ``PASSAGE`` bytes into runs around the same anchor.

    A window's anchor is the first n-gram of ``GRAM`` bytes with the least hash in
    it, so equal windows have equal anchors, and equal surroundings give equal runs. Rows:
    anchor, hash of the run's bytes, doc_id, first and last window start. Around
    ``common`` anchors every window is a run of its own; hashed together with that anchor it gives its own.
    """
    data, offsets = text_buffer(block.column(1))
    n = len(data) - PASSAGE + 1
    if n < 1:
        return np.zeros((5, 0), np.int64)
    at = np.arange(len(data) - GRAM + 1)
    grams = least = span_hashes(data, at, at + GRAM)
    width, reach = 1, PASSAGE - GRAM + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[reach - width : reach - width + n])
    text = np.repeat(np.arange(block.num_rows), np.diff(offsets))[:n]
    inside = offsets[1:][text] - np.arange(n) >= PASSAGE
    ids = block.column(0)
    inside &= ~np.asarray(ids.is_null())[text]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (grams[: n - 1] == least[:-1])
    if len(common):
        alone = np.isin(least, common)
        new |= alone
    starts = np.flatnonzero(new & inside)
    stops = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    content = span_hashes(data, starts, stops + PASSAGE)
    anchor = least[starts]
    if len(common):
        anchor = np.where(alone[starts], mix(mix(content) + anchor), anchor)
    doc = np.asarray(ids.fill_null(0))[text[starts]]
    base = offsets[:-1][text[starts]]
    return np.array([anchor.view(np.int64), content.view(np.int64), doc, starts - base, stops - base])


def firsts_and_repeats(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of segments with equal content, the first in (doc_id, place) order, and the later ones.

    Content is equal where both its hash and the anchor are: one hash of 64 bits
    would take different segments of a large corpus for equal.
    """
    rows = rows[:, np.lexsort((rows[3], rows[2], rows[0], rows[1]))]
    later = np.zeros(rows.shape[1], bool)
    later[1:] = (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)
    same_place = np.zeros_like(later)  # a row of the input that is there twice
    same_place[1:] = later[1:] & (rows[2:4, 1:] == rows[2:4, :-1]).all(axis=0)
    rows, later = rows[:, ~same_place], later[~same_place]
    return rows[:, ~later], rows[:, later]


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the suffixes at ``starts`` (ascending) have a previous factor of ``PASSAGE`` bytes or more.

    The suffixes are put in order by prefix doubling. The closest entries before
    and after a suffix in that order that start earlier in the text hold its
    longest previous factor.
    """
    padded = np.concatenate((data, np.zeros(PASSAGE + 8, np.uint8)))
    keys = np.zeros(len(data) + PASSAGE, np.uint64)
    for at in range(8):
        keys = (keys << np.uint64(8)) | padded[at : at + len(keys)]
    ranks, length = np.unique(keys, return_inverse=True)[1].astype(np.uint64), 8
    while length < PASSAGE:
        step = min(length, PASSAGE - length)
        pairs = (ranks[:-step] << np.uint64(32)) | ranks[step:]
        if length + step == PASSAGE:
            ranks = pairs[starts]
        else:
            ranks = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        length += step
    order = np.argsort(ranks, kind="stable")
    ranks = ranks[order]
    found = np.zeros(len(starts), bool)
    for direction in (1, -1):
        place, rank = order[::direction], ranks[::direction]
        smaller = np.arange(len(place)) - 1
        open_ = np.flatnonzero(smaller >= 0)
        while len(open_ := open_[place[smaller[open_]] > place[open_]]):
            smaller[open_] = smaller[smaller[open_]]
            open_ = open_[smaller[open_] >= 0]
        match = smaller >= 0
        match[match] = rank[smaller[match]] == rank[match]
        found[place[match]] = True
    return found


def repeated_windows(batch: pa.RecordBatch) -> np.ndarray:
    """Which of all windows of the texts in column ``bytes``, counted through, equal an earlier one.

    As ``repeated_starts``, for an anchor with more text than a suffix order
    should hold: windows meet by their hashes, some at a time, and then compare bytes.
    """
    hashes = []
    for block in text_blocks(batch, 3):
        data, offsets = text_buffer(block.column(3))
        starts = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= PASSAGE)
        hashes.append(span_hashes(data, starts, starts + PASSAGE))
    hashes = np.concatenate(hashes)
    data, offsets = text_buffer(batch.column(3))
    ends = np.cumsum(np.diff(offsets) - PASSAGE + 1)
    windows = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)
    found = np.zeros(len(hashes), bool)
    parts = np.uint64(len(hashes) // HASHED_WINDOWS + 1)
    for part in range(int(parts)):
        some = np.flatnonzero(hashes % parts == part)
        some = some[np.argsort(hashes[some], kind="stable")]
        again = np.flatnonzero(hashes[some[1:]] == hashes[some[:-1]])
        for at in range(0, len(again), 1 << 17):
            pair = some[again[at : at + (1 << 17)] + np.array([[0], [1]])]
            before, after = windows[pair + (PASSAGE - 1) * ends.searchsorted(pair, side="right")]
            found[pair[1]] = (before == after).all(axis=1)
    return found


def whole_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Joins batches that come in order of their first column until they hold ``size`` bytes; equal values stay together."""
    held, held_bytes, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held_bytes >= size:
            other = np.flatnonzero(np.asarray(batch.column(0)) != last)
            if len(other):
                yield pa.concat_batches([*held, batch.slice(0, other[0])])
                held, held_bytes, batch = [], 0, batch.slice(other[0])
        held.append(batch)
        held_bytes += batch.nbytes
        last = batch.column(0)[-1].as_py()
    if held:
        yield pa.concat_batches(held)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, low, high): byte spans covered by passages that start earlier in the corpus; spans may overlap."""
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    common = common_anchors(rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _held_segments(batches, common):
            first, later = firsts_and_repeats(found)
            yield _table(first)
            later[0] = later[2]  # spans that are decided go by document; they need not meet their anchor
            later[1] = 0
            yield _table(later)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, HELD_BYTES):
            found = np.array([np.asarray(c, np.int64) for c in batch.columns])
            decided = found[1] == 0
            yield _table(found[:, decided])
            first, later = firsts_and_repeats(found[:, ~decided])
            later[1] = 0
            yield _table(later)
            first = first[:, np.argsort(first[0], kind="stable")]
            shared = np.zeros(first.shape[1] + 1, bool)
            shared[1:-1] = first[0, 1:] == first[0, :-1]
            yield _table(first[:, shared[1:] | shared[:-1]])

    settled = stage(_by_anchor(rows.mapInArrow(send, SEGMENT)).mapInArrow(settle, SEGMENT), "segments")
    whole = settled.where("content = 0").select("doc_id", "low", (F.col("high") + PASSAGE).alias("high"))
    unsure = settled.where("content <> 0").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("runs"))

    def surroundings(block: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc_id, text, runs in zip(*(c.to_pylist() for c in block.columns)):
            text = text.encode()
            out += [(r["anchor"], doc_id, r["low"], text[r["low"] : r["high"] + PASSAGE]) for r in runs]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "doc_id", "low", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, SORTED_BYTES):
            doc, low = np.asarray(batch.column(1)), np.asarray(batch.column(2))
            data, offsets = text_buffer(batch.column(3))
            sizes = np.diff(offsets) - PASSAGE + 1
            run = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run]
            small = len(data) < 2 * SORTED_BYTES
            found = np.flatnonzero(repeated_starts(data, offsets[:-1][run] + inside) if small else repeated_windows(batch))
            edge = np.ones(len(found) + 1, bool)
            edge[1:-1] = (np.diff(found) != 1) | (np.diff(run[found]) != 0)
            first, last = found[edge[:-1]], found[edge[1:]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc[run[first]]),
                    pa.array((low[run[first]] + inside[first]).astype(np.int32)),
                    pa.array((low[run[first]] + inside[last] + PASSAGE).astype(np.int32)),
                ],
                ["doc_id", "low", "high"],
            )

    regions = map_text(rows.join(unsure, "doc_id"), surroundings, "anchor long, doc_id long, low int, bytes binary", "runs")
    return whole.union(_by_anchor(regions, "doc_id", "low").mapInArrow(compare, "doc_id long, low int, high int"))


def _by_anchor(rows: DataFrame, *then: str) -> DataFrame:
    """Rows of an anchor follow each other, so a task needs to hold only some anchors at a time, however many it gets."""
    return rows.repartition("anchor").sortWithinPartitions("anchor", *then)


def common_anchors(rows: DataFrame) -> np.ndarray:
    """Anchors around which a large share of all texts differ, such as those of a common line.

    An anchor that is common overall is common in some task, so each task
    reports only its own; fewer than ``COMMON`` pass the limit over all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _held_segments(batches, np.zeros(0, np.uint64)):
            first, _ = firsts_and_repeats(found)
            anchors, counts = np.unique(first[0], return_counts=True)
            often = counts * 2 * COMMON > first.shape[1]
            anchors, counts = np.append(anchors[often], 0), np.append(counts[often], first.shape[1])
            total = np.append(np.zeros(often.sum(), bool), True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(counts), pa.array(total)], ["anchor", "n", "total"])

    counts = stage(
        rows.mapInArrow(count, "anchor long, n long, total boolean").groupBy("anchor", "total").agg(F.sum("n").alias("n")),
        "common-anchors",
    )
    total = counts.where("total").agg(F.sum("n")).first()[0] or 0
    limit = max(total / COMMON, COMMON)
    found = [r.anchor for r in counts.where(~F.col("total") & (F.col("n") > limit)).collect()]
    return np.array(found, np.int64).view(np.uint64)


def _held_segments(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[np.ndarray]:
    held, size = [], 0
    for batch in batches:
        for block in text_blocks(batch):
            held.append(segments(block, common))
            size += block.column(1).nbytes
            if size >= HELD_BYTES:
                found, held, size = np.concatenate(held, axis=1), [], 0
                yield found
    if held:
        yield np.concatenate(held, axis=1)


def _table(rows: np.ndarray) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(rows, kinds)], _NAMES)


def remove_repeats(docs: DataFrame, carried: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """Cuts every byte that lies in a passage of ``PASSAGE`` bytes which also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same
    document; passages never cross documents and are judged on the input.
    Returns one row per input row: doc_id, kept (the remaining bytes), n_bytes,
    n_removed, n_spans (removed runs) and, if any columns of ``docs`` are to be
    ``carried``, a struct ``row`` that holds them under their own names. With
    ``whole_characters``, what is left of a character that was cut apart goes too. A null text counts as empty; a document
    without doc_id is neither cut nor searched; rows that repeat a doc_id and
    text are one document and cut alike; an empty table gives an empty result.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list("low").alias("span_lows"), F.collect_list("high").alias("span_highs"))

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, low, high in zip(*(c.to_pylist() for c in block.columns[1:4])):
            data = np.frombuffer(text.encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, np.array(low or [], np.int64), 1)
            np.add.at(depth, np.array(high or [], np.int64), -1)
            gone = np.cumsum(depth[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept = data[~gone].tobytes()
            if whole_characters:
                kept = kept.decode("utf-8", "ignore").encode()
            rows.append((kept, len(data), int(gone.sum()), runs))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", *more]
        found = (pa.array(c, t) for c, t in zip(zip(*rows), kinds))
        return pa.RecordBatch.from_arrays([block.column(0), *found, *block.columns[4:]], names)

    more = ["row"] if carried else []
    rows = docs.select("doc_id", "text", *(F.struct(*(docs[f"`{c}`"] for c in carried)).alias(name) for name in more))
    schema = T._parse_datatype_string("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    for name in more:
        schema.add(rows.schema[name])
    return map_text(rows.join(spans, "doc_id", "left"), cut, schema, "span_lows", "span_highs", *more)
