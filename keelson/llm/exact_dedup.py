"""Exact duplicates by content-defined chunk recipes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import map_text, stage
from keelson.llm.text_arrays import IS_SPACE, text_buffer

CHUNK_BITS = 10  # a chunk ends where this many bits of the rolling hash are zero: 1 KiB on average
MAX_CHUNK = 1 << 14  # text without such places is cut at this length


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places where a hash of the last 16 bytes ends a chunk; they move with the content."""
    rolled = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    factor = 0x85EBCA6B
    for step in (1, 2, 4, 8):
        older = rolled[:-step] if step < len(rolled) else rolled[:0]
        newer = rolled.copy()
        newer[step:] += older * np.uint32(pow(factor, step, 1 << 32))
        rolled = newer
    rolled ^= rolled >> np.uint32(15)
    return np.flatnonzero((rolled * np.uint32(0xC2B2AE35)) >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def squeeze_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns every run of white space into one space, within each text."""
    space = IS_SPACE[data]
    repeated = np.zeros(len(data), bool)
    repeated[1:] = space[1:] & space[:-1]
    repeated[offsets[:-1][offsets[:-1] < len(data)]] = False
    kept = ~repeated
    places = np.concatenate(([0], np.cumsum(kept)))
    return np.where(space, np.uint8(0x20), data)[kept], places[offsets]


def _recipes(block: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = squeeze_spaces(*text_buffer(block.column(1)))
    text, digests, recipes, checks = data.tobytes(), [], [], []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        digests.append(hashlib.sha256(text[start:end]).hexdigest())
        edges = [0]
        for edge in (*chunk_ends(data[start:end]).tolist(), end - start):
            edges.extend(range(edges[-1] + MAX_CHUNK, edge, MAX_CHUNK))
            if edge > edges[-1]:
                edges.append(edge)
        chunks = [hashlib.sha256(text[start + a : start + b]).digest() for a, b in zip(edges, edges[1:])]
        recipes.append([int.from_bytes(c[:8], "little", signed=True) for c in chunks])
        checks.append([c[8:] for c in chunks])
    return pa.RecordBatch.from_arrays(
        [
            block.column(0),
            pa.array(digests, pa.string()),
            pa.array(recipes, pa.list_(pa.int64())),
            pa.array(checks, pa.list_(pa.binary())),
        ],
        ["doc_id", "text_sha256", "recipe", "checks"],
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which documents are the same text, white space aside, and which one of each group stays.

    Every text is read once and cut into content-defined chunks. A chunk gets a
    64-bit identifier, verified against the rest of its SHA-256: should two
    different chunks ever share one, full digests are compared instead. Texts
    are equal when their ordered identifier lists are, so only those lists move
    between tasks, never the texts.

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the
    group), group_size, kept, text_sha256 (of the text with each run of white
    space as one space). A null text counts as empty, and empty texts are one
    group; rows that repeat the smallest doc_id are all kept; an empty table
    gives an empty result. Other columns of the input are ignored.
    """
    recipes = stage(
        map_text(docs, _recipes, "doc_id long, text_sha256 string, recipe array<long>, checks array<binary>"),
        "recipes",
    )
    chunks = recipes.select(F.explode(F.arrays_zip("recipe", "checks")).alias("chunk"))
    clashes = (
        chunks.groupBy("chunk.recipe")
        .agg(F.min("chunk.checks").alias("low"), F.max("chunk.checks").alias("high"))
        .where("low <> high")
    )
    identity = ["recipe"] if clashes.isEmpty() else ["recipe", "checks"]
    groups = stage(
        recipes.groupBy(*identity)
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1"),
        "copy-groups",
    )
    return recipes.join(groups, identity, "left").select(
        "doc_id",
        F.coalesce("first_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.coalesce("first_id", "doc_id"), F.col("first_id").isNull()).alias("kept"),
        "text_sha256",
    )
