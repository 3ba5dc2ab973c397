"""Near duplicates by HyperMinHash sketches, confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.components import components
from keelson.llm.staging import map_text, stage
from keelson.llm.text_arrays import LOWER_ASCII, mix, span_hashes, text_buffer, word_spans

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
BANDS, BAND_ROWS = 36, 5  # a pair that is 80 % alike shares no band less than once in a million times
BUCKETS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
BLOCK = 256  # texts of one family that a task compares with as many others

_random = np.random.default_rng(3)
_FACTORS = _random.integers(1, 1 << 62, BUCKETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, BUCKETS, dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; a shorter text is one shingle, one without words none."""
    data, offsets = text_buffer(texts)
    data = LOWER_ASCII[data]
    starts, ends, bounds = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    joined = hashes[: max(len(hashes) - words + 1, 0)].copy()
    for at in range(1, words):
        joined = mix(joined) + hashes[at : at + len(joined)]
    joined = mix(joined)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(joined[start : end - words + 1]))
        else:
            short = np.full(min(end - start, 1), end - start, np.uint64)
            for word in hashes[start:end]:
                short = mix(short) + word
            sets.append(short)
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch: for each bucket's own hash, the minimum's leading zeros and the bits after its first one."""
    lowest = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(lowest, (shingles[at : at + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=lowest)
    zeros = 64 - np.frexp((lowest >> np.uint64(11)).astype(np.float64))[1] - 11
    shifted = lowest << np.minimum(zeros + 1, 63).astype(np.uint64)
    return (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | (shifted >> np.uint64(64 - MANTISSA_BITS)).astype(np.uint16)


def estimated_similarity(matches: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the share of equal registers, less the share that is equal by chance.

    Two different minima are in the same power-of-two range with probability 1/3
    and then agree on the kept bits once in 2 ** MANTISSA_BITS.
    """
    chance = 2.0**-MANTISSA_BITS / 3
    return (matches / BUCKETS - chance) / (1 - chance)


def confirmed_links(sets: list[np.ndarray], ids: list[int], first: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all similar texts of two groups: ``sets[:first]`` and the rest (or within one, if first is 0).

    Estimates choose the order, likeliest pairs first; pairs far below the limit
    are left out, and so are pairs that earlier links already join.
    """
    sketches = np.array([registers(s) for s in sets])
    matches = np.zeros((len(sets), len(sets)), np.uint16)
    for column in sketches.T:
        matches += column[:, None] == column
    likeness = estimated_similarity(matches)
    inside = np.triu(np.ones_like(likeness, bool), 1)
    if first:
        inside[:first, :first] = inside[first:, first:] = False
    # six standard errors of the estimate at the limit
    floor = percent / 100 - 6 * np.sqrt(percent / 100 * (1 - percent / 100) / BUCKETS)
    left, right = np.nonzero(inside & (likeness >= floor))
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for pair in np.argsort(-likeness[left, right], kind="stable").tolist():
        a, b = int(left[pair]), int(right[pair])
        if find(a) == find(b):
            continue
        small, large = sorted((len(sets[a]), len(sets[b])))
        if 100 * small < percent * large:
            continue
        common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if 100 * common >= percent * (small + large - common):
            root[find(a)] = find(b)
            yield ids[a], ids[b]


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles are at least ``percent`` % alike (Jaccard).

    Words are separated by white space, A-Z in lower case. Texts with one and the
    same set count as one from the start. Sketch bands that two texts share put
    both into a family; within a family, blocks of texts are compared with each
    other by their sketches, and likely pairs are confirmed on full sets. A
    family larger than a block is spread over many tasks, and its texts are first
    compared with the lowest texts that share their bands. Tables that grow with
    the documents are merged, never broadcast, so the driver holds none of them.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id reachable over links, itself included), kept (doc_id is
    component_id). Null texts and texts without words have no shingles and no
    links; a null doc_id is kept and linked with nothing. Rows that repeat a doc_id
    are one node of the graph, linked by any of their texts. An empty table gives
    an empty result. Other columns are ignored.
    """

    def sketch(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(block.column(1), words)
        keys, bands = [], []
        for shingles in sets:
            keys.append(int((mix(shingles) + shingles).sum().astype(np.int64)) if len(shingles) else None)
            bands.append(band_keys(registers(shingles)) if len(shingles) else [])
        return pa.RecordBatch.from_arrays(
            [
                block.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(keys, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )

    sketches = stage(
        map_text(docs, sketch, "doc_id long, n_shingles long, set_key long, bands array<long>"), "sketches"
    )
    linkable = sketches.where("set_key is not null and doc_id is not null")
    same = ["set_key", "n_shingles"]
    sets = stage(linkable.groupBy(*same).agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands")), "sets")

    banded = stage(sets.select("head", F.explode("bands").alias("band")), "bands")
    shared = stage(
        banded.groupBy("band").agg(F.min("head").alias("lowest"), F.max("head").alias("highest")).where("lowest < highest")
        .select("band", "lowest"),
        "shared-bands",
    )
    # A text's bands lead to up to BANDS lowest texts. It is linked to the least of them only, and these with each
    # other: that joins the same texts, and the links between lowest texts are the same for a whole group of copies.
    lows = stage(banded.join(shared.hint("merge"), "band").groupBy("head").agg(F.array_sort(F.collect_set("lowest")).alias("lows")), "lows")
    star = F.explode(F.concat(F.array("head"), F.slice("lows", 2, BANDS))).alias("one")
    loose = stage(lows.select(star, F.col("lows")[0].alias("lowest")).where("one <> lowest").distinct(), "loose-links")
    links = _confirm(docs, components(loose), lows, words, percent)
    found = components(links)

    heads = stage(
        sets.drop("bands").join(found.hint("merge"), sets["head"] == found["node"], "left")
        .select(*same, F.coalesce("component", "head").alias("group_id")),
        "heads",
    )
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("group_id")), F.col("doc_id"))
    return (
        sketches.drop("bands").join(heads.hint("merge"), same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def band_keys(sketch: np.ndarray) -> list[int]:
    rows = sketch.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys) + column
    return mix(keys).astype(np.int64).tolist()


def _confirm(docs: DataFrame, families: DataFrame, lows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between texts of the same family, enough of them to join every similar pair.

    In a family of more than a block, each text first meets the lowest texts of
    its own bands. What that joins is not compared again within itself, so a
    large group of copies costs each of them a few comparisons, not one with every other.
    """
    sizes = families.groupBy("component").count()
    members = stage(families.withColumnRenamed("node", "doc_id").join(sizes.hint("merge"), "component"), "families")
    texts = stage(docs.select("doc_id", "text").join(members.select("doc_id").hint("merge"), "doc_id"), "family-texts")

    large = members.where(F.col("count") > BLOCK).select("doc_id")
    near = lows.select(F.col("head").alias("doc_id"), F.explode("lows").alias("lowest")).where("doc_id <> lowest")
    near = stage(near.join(large.hint("merge"), "doc_id"), "lowest-texts")
    spread = near.groupBy("lowest").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    met = near.join(spread.hint("merge"), "lowest").select("doc_id", F.col("lowest").alias("family"), _block("blocks").alias("two"), F.lit(1).alias("side"))
    meeting = spread.select(
        F.col("lowest").alias("doc_id"), F.col("lowest").alias("family"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("two"), F.lit(0).alias("side"),
    )
    first = _compare(texts, met.union(meeting).withColumn("one", F.lit(-1)), words, percent)
    return first.union(_compare(texts, _block_pairs(members, components(first)), words, percent))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks))


def _block_pairs(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Deals each family's texts into blocks, and pairs each block with all but those that are joined to it already.

    What is joined and larger than a block has blocks of its own; the rest of the family shares some.
    """
    part = F.coalesce(joined["component"], members["doc_id"]).alias("part")
    parts = members.join(joined.hint("merge"), members["doc_id"] == joined["node"], "left").select("doc_id", members["component"].alias("family"), part)
    own = parts.groupBy("part").count().where(F.col("count") > BLOCK).select("part", F.lit(True).alias("own"))
    dealt = stage(
        parts.join(own.hint("merge"), "part", "left")
        .select("doc_id", "family", F.coalesce("own", F.lit(False)).alias("own"), F.when(F.col("own"), F.col("part")).otherwise(0).alias("part")),
        "family-parts",
    )
    key = ["family", "own", "part"]
    blocks = dealt.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    family = Window.partitionBy("family")
    stop = F.sum("blocks").over(family.orderBy("own", "part"))
    ranges = blocks.select(*key, "blocks", (stop - F.col("blocks")).alias("start"), F.sum("blocks").over(family).alias("all"))
    placed = dealt.join(ranges.hint("merge"), key).withColumn("block", F.col("start") + _block("blocks"))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("all") - 1)))
    return others.where(~F.col("own") | (F.col("other") < F.col("start")) | (F.col("other") >= F.col("start") + F.col("blocks"))).select(
        "doc_id", "family", F.greatest("block", "other").alias("two"), (F.col("block") > F.col("other")).cast("int").alias("side"),
        F.least("block", "other").alias("one"),
    )


def _compare(texts: DataFrame, tasks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the two sides of each task (family, one, two), or within the only side if one is two."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["doc_id", "text"]).sort_values(["side", "doc_id"])
        first = int((rows["side"] == 0).sum()) if rows["one"].iat[0] != rows["two"].iat[0] else 0
        sets = shingle_sets(pa.array(rows["text"], pa.large_string()), words)
        return pd.DataFrame(confirmed_links(sets, rows["doc_id"].tolist(), first, percent), columns=["a", "b"])

    return stage(texts.join(tasks.hint("merge"), "doc_id").groupBy("family", "one", "two").applyInPandas(compare, "a long, b long"), "links")
