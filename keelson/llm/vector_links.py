"""Near-duplicate vectors by a subspace pigeonhole join.

If two unit vectors are close, then in every rotation at least one block of
their coordinates is no farther apart than its share of the distance. Blocks
of many rotations are joined where their coordinates have equal signs, pairs over the share
are dropped, and the union of what is left is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import components
from keelson.llm.staging import stage
from keelson.llm.text_arrays import mix
from keelson.session import bounded_broadcast, ship_package

COSINE = 0.9
MISSED = 0.005  # chance to miss a pair exactly at the limit; it falls steeply for closer ones
# Of the pairs at the limit with equal signs in a block, those within the block's share of the distance.
WITHIN_SHARE = 0.68
CROWD = 64  # vectors in one cell that are tried as a group of copies
CROWD_TABLES = 16  # blocks looked at for crowds
MEMBERS = 64  # vectors of a group in one comparison
_STEP = 1 / 256  # of a coordinate as it is sent
_SURE = 1e-9  # radians left for rounding


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, unit): one row for each id whose vector has a direction; of several, the least vector."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("v")).select("vec_id", F.transform("v", lambda c: c.cast("double")).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, c: total + c * c)).alias("norm")
    rows = rows.select("*", norm).where("norm > 0")
    return rows.select("vec_id", F.transform("v", lambda c: c / F.col("norm")).alias("unit"))


def dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, c: total + c)


def angle(cosine: Column) -> Column:
    return F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))


class Blocks:
    """How vectors are rotated and cut: blocks of about log2(n) coordinates, and more of them the longer they are."""

    def __init__(self, n: int, size: int, cosine: float):
        self.size = size
        self.width = min(max(math.ceil(math.log2(max(n, 2))), 8), 40, size)
        equal_signs = (1 - math.acos(cosine) / math.pi) ** self.width
        self.count = math.ceil(math.log(MISSED) / math.log1p(-WITHIN_SHARE * equal_signs))
        self.each = size // self.width  # blocks of one rotation
        self.reach = math.sqrt(2 * (1 - cosine) * self.width / size) + math.sqrt(self.width) * _STEP

    def cells(self, vectors: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of the first ``count`` blocks: the cell of every vector, and its coordinates in whole steps."""
        random = np.random.default_rng(11)
        powers = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        for number in range(count):
            if number % self.each == 0:
                rotated = vectors @ np.linalg.qr(random.normal(size=(self.size, self.size)))[0]
            at = number % self.each * self.width
            block = rotated[:, at : at + self.width]
            signs = ((block > 0) * powers).sum(axis=1, dtype=np.uint64)
            yield mix(mix(signs) + np.uint64(number)).astype(np.int64), np.clip(np.rint(block / _STEP), -127, 127).astype(np.int8)


def _units(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def in_cells(vectors: DataFrame, blocks: Blocks, count: int, coordinates: bool) -> DataFrame:
    """(item, cell, part): every vector's cells; ``part`` has its coordinates there, or is null."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                piece = batch.slice(at, 2048)
                for cell, part in blocks.cells(_units(piece.column(1)), count):
                    sent = pa.array([p.tobytes() for p in part] if coordinates else [None] * len(part), pa.binary())
                    yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(cell), sent], ["item", "cell", "part"])

    return vectors.select("item", "unit").mapInArrow(send, "item long, cell long, part binary")


def copy_groups(vectors: DataFrame, blocks: Blocks, cosine: float) -> DataFrame:
    """(vec_id, unit, item, centre, radius): vectors in tight groups share an item, the others are their own.

    Vectors of a crowded cell are a group as far as they lie within half the
    limit's angle of its centre: then any two of them are linked, and a group of a
    million copies needs no comparison of its members.
    """
    cells = stage(in_cells(vectors.withColumnRenamed("vec_id", "item"), blocks, min(CROWD_TABLES, blocks.count), False).drop("part"), "vector-cells")
    crowds = cells.groupBy("cell").count().where(F.col("count") >= CROWD)
    chosen = cells.join(bounded_broadcast(crowds), "cell").groupBy("item").agg(F.max_by("cell", F.struct("count", "cell")).alias("cell"))
    near = stage(vectors.join(chosen.withColumnRenamed("item", "vec_id"), "vec_id"), "crowded-vectors")
    sums = near.groupBy("cell").agg(F.array(*(F.sum(F.col("unit")[k]) for k in range(blocks.size))).alias("sum"))
    length = F.sqrt(dot("sum", "sum"))
    centres = sums.select("cell", length.alias("length"), "sum").where("length > 0").select("cell", F.transform("sum", lambda c: c / F.col("length")).alias("centre"))
    placed = near.join(bounded_broadcast(centres), "cell").withColumn("_off", angle(dot("unit", "centre")))
    placed = placed.where(F.col("_off") <= math.acos(cosine) / 2 - _SURE)
    groups = placed.groupBy("cell").agg(F.min("vec_id").alias("item"), F.max("_off").alias("radius"), F.first("centre").alias("centre"))
    grouped = placed.select("vec_id", "cell").join(bounded_broadcast(groups), "cell").drop("cell")
    rows = vectors.join(grouped, "vec_id", "left")
    return stage(
        rows.select("vec_id", "unit", F.coalesce("item", "vec_id").alias("item"), F.coalesce("centre", "unit").alias("centre"), F.coalesce("radius", F.lit(0.0)).alias("radius"), F.col("item").isNotNull().alias("grouped")),
        "vector-items",
    )


def candidate_pairs(members: DataFrame, blocks: Blocks) -> DataFrame:
    """(a, b), a < b: items that share a cell and, if both are single vectors, are within the block's share of the distance."""
    alone = in_cells(members.where("not grouped"), blocks, blocks.count, True)
    groups = in_cells(members.where("grouped"), blocks, blocks.count, False).distinct()  # one row, however many members are in a cell

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by cell; the last cell may go on in the next batch
            cell = np.asarray(batch.column(1))
            cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if cut:
                yield from pairs([*held, batch.slice(0, cut)])
                held = []
            elif held and len(cell) and held[-1].column(1)[0].as_py() != cell[0]:
                yield from pairs(held)
                held = []
            held.append(batch.slice(cut))
        yield from pairs(held)

    def pairs(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts, schema=parts[0].schema).combine_chunks() if parts else None
        if table is None or table.num_rows < 2:
            return
        item, cell = np.asarray(table["item"]), np.asarray(table["cell"])
        group = np.asarray(table["part"].is_null())
        place = np.zeros((len(item), blocks.width), np.int16)
        place[~group] = np.frombuffer(b"".join(table["part"].drop_null().to_pylist()), np.int8).reshape(-1, blocks.width)
        last = np.searchsorted(cell, cell, side="right") - 1
        for step in range(1, int((last - np.arange(len(cell))).max()) + 1):
            one = np.flatnonzero(np.arange(len(cell)) + step <= last)
            for at in range(0, len(one), 1 << 18):
                a = one[at : at + (1 << 18)]
                b = a + step
                apart = (place[a] - place[b]).astype(np.float32)
                near = group[a] | group[b] | ((apart * apart).sum(axis=1) <= (blocks.reach / _STEP) ** 2)
                a, b = item[a[near]], item[b[near]]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    cells = alone.unionByName(groups).repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(meet, "a long, b long").distinct()


def link_counts(members: DataFrame, pairs: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """(vec_id, n): links to vectors of other items; and (a, b): the items that have any.

    The angle between two centres and the groups' radii mostly decide for all members at
    once. Where they can't, each member of one item is compared with blocks of the other's.
    """
    limit = math.acos(cosine)
    items = stage(members.groupBy("item").agg(F.first("centre").alias("centre"), F.first("radius").alias("radius"), F.count(F.lit(1)).alias("size")), "items")
    side = lambda name: items.select(F.col("item").alias(name), F.col("centre").alias(f"{name}_centre"), F.col("radius").alias(f"{name}_radius"), F.col("size").alias(f"{name}_size"))
    known = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("cosine", dot("a_centre", "b_centre"))
    spread = F.col("a_radius") + F.col("b_radius")
    single = (F.col("a_size") == 1) & (F.col("b_size") == 1)
    apart = angle(F.col("cosine"))
    linked = F.when(single, F.col("cosine") >= cosine).when(apart + spread <= limit - _SURE, True).when(apart - spread > limit + _SURE, False)
    judged = stage(known.select("a", "b", "a_size", "b_size", linked.alias("linked")), "item-pairs")
    swapped = lambda rows, *more: rows.select("a", "b", *more).union(rows.select("b", "a", *more[::-1]))

    sure = judged.where("linked")
    whole = swapped(sure, "a_size", "b_size").groupBy("a").agg(F.sum("b_size").alias("n"))
    by_item = members.select("vec_id", "item").join(whole.withColumnRenamed("a", "item"), "item").select("vec_id", "n")

    open_pairs = swapped(judged.where("linked is null"))
    touched = open_pairs.select(F.col("a").alias("item")).distinct()
    near = members.join(touched, "item", "left_semi").select("item", "vec_id", "unit")
    block = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / MEMBERS)).alias("block")
    others = near.join(items.select("item", "size"), "item").select("item", block, "unit").groupBy("item", "block").agg(F.collect_list("unit").alias("others"))
    met = open_pairs.join(near.withColumnRenamed("item", "a"), "a").join(others.withColumnRenamed("item", "b"), "b")
    found = F.size(F.filter("others", lambda other: dot("unit", other) >= cosine))
    compared = stage(met.select("vec_id", "a", "b", found.cast("long").alias("n")).where("n > 0"), "member-links")
    links = sure.select("a", "b").union(compared.where("a < b").select("a", "b")).distinct()
    return by_item.union(compared.select("vec_id", "n")).groupBy("vec_id").agg(F.sum("n").alias("n")), stage(links, "item-links")


def linked_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links vectors whose cosine is at least ``cosine`` and follows the links.

    ``embeddings`` has vec_id and embedding, all of one length. Returns one row per input row: vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable, itself
    included), kept (vec_id is component_id). No pair below the limit is linked; one
    exactly at it is missed with a chance of ``MISSED``, one of cosine 0.95 practically never.

    Null and zero vectors and those with null or non-finite entries link with
    nothing, nor does a null vec_id, whose component_id is null and which is kept. Rows that repeat a vec_id are one vector, the
    least of theirs. An empty table gives an empty result. Other columns are ignored.
    """
    ship_package(embeddings.sparkSession)
    vectors = stage(finite_vectors(embeddings), "unit-vectors")
    first = vectors.first()
    result = "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    if first is None:
        rows = embeddings.select("vec_id", F.lit(None).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id"))
    else:
        blocks = Blocks(vectors.count(), len(first.unit), cosine)
        members = copy_groups(vectors, blocks, cosine)
        counts, links = link_counts(members, candidate_pairs(members, blocks), cosine)
        sizes = members.where("grouped").groupBy("item").agg((F.count(F.lit(1)) - 1).alias("inside"))
        found = (
            members.select("vec_id", "item").join(counts, "vec_id", "left").join(sizes, "item", "left")
            .join(components(links).withColumnRenamed("node", "item"), "item", "left")
            .select("vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce("inside", F.lit(0))).alias("n_links"), F.coalesce("component", "item").alias("component_id"))
        )
        rows = embeddings.select("vec_id").join(found, "vec_id", "left")
    return rows.select(*result).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
