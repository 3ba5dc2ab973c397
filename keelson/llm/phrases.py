"""Collocations: phrases whose words stand together far more often than apart, counted in word tries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.staging import stage, text_blocks
from keelson.llm.text_arrays import LOWER_ASCII, mix, span_hashes, text_buffer
from keelson.session import ship_package

LONGEST = 3  # words
LEAST_COUNT = 10
CONTAINED = 50  # percent of a phrase's occurrences that lie in one longer phrase
TOP = 2_000  # phrases reported for each language
NO_LANGUAGE = "und"

# Pieces end at punctuation and line breaks; words within them at spaces and tabs.
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))

FIRST_WORD_BITS = 24  # of a phrase's 64-bit key; the others come from its other words
FAN_BITS = 4
BURST = 20_000  # phrases in a container before it is split by the key's next bits
HELD = 400_000  # phrases that a task keeps in its trie
SPELT = 200_000  # phrases that a task keeps as text
FILTER_BITS = 1 << 27  # 16 MB, whatever the size of the corpus
SLICE_BITS = FILTER_BITS // 64


@dataclass
class Words:
    """The words of a block of texts in order: where they are, their hashes, and the piece and language of each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    languages: list[str]
    language: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch) -> Words:
        """``block`` has the texts and their languages in its second and third column."""
        data, offsets = text_buffer(block.column(1))
        data = LOWER_ASCII[data]
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~_ENDS_WORD[data]
        begin, finish = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begin[inner], finish[inner - 1] = solid[inner + 1], solid[inner]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
        text = np.searchsorted(offsets, starts, side="right") - 1
        piece = np.cumsum(_ENDS_PIECE[data])[starts] + text if len(starts) else text
        names = block.column(2).dictionary_encode()
        number = np.asarray(names.indices, np.int64)[text]
        named = span_hashes(*_with_spans(names.dictionary))[number] if len(starts) else np.zeros(0, np.uint64)
        return cls(data, starts, ends, piece, names.dictionary.to_pylist(), number, mix(span_hashes(data, starts, ends) + named))

    def keys(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``n`` words begin, and their keys, in which those of one first word share the high bits."""
        count = max(len(self.starts) - n + 1, 0)
        at = np.flatnonzero(self.piece[:count] == self.piece[n - 1 : n - 1 + count])
        rest = np.zeros(len(at), np.uint64)
        for word in range(1, n):
            rest = mix(rest) + self.hashes[at + word]
        low = np.uint64(64 - FIRST_WORD_BITS)
        return at, ((self.hashes[at] >> low) << low) | (mix(rest + self.hashes[at]) >> np.uint64(FIRST_WORD_BITS))


def _with_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_buffer(texts)
    return data, offsets[:-1], offsets[1:]


class PhraseTrie:
    """Counts phrase keys in hash tables under a shallow trie over their words.

    A key's high bits stand for the first word, so each subtree holds all
    phrases of some first words. A table that grows too large bursts into
    smaller ones, one level down. Whole subtrees leave as sorted runs.
    """

    def __init__(self):
        self.root: list = [Counter() for _ in range(1 << FAN_BITS)]
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        self._add(self.root, np.sort(keys), 64 - FAN_BITS)

    def _add(self, node: list, keys: np.ndarray, shift: int) -> None:
        child = (keys >> np.uint64(shift)) & np.uint64((1 << FAN_BITS) - 1)
        bounds = np.searchsorted(child, np.arange((1 << FAN_BITS) + 1, dtype=np.uint64))
        for number in range(1 << FAN_BITS):
            part = keys[bounds[number] : bounds[number + 1]]
            if not len(part):
                continue
            if isinstance(node[number], list):
                self._add(node[number], part, shift - FAN_BITS)
                continue
            table = node[number]
            before = len(table)
            table.update(part.tolist())
            self.size += len(table) - before
            if len(table) > BURST and shift >= FAN_BITS:
                node[number] = self._burst(table, shift - FAN_BITS)

    def _burst(self, table: Counter, shift: int) -> list:
        node = [Counter() for _ in range(1 << FAN_BITS)]
        for key, count in table.items():
            node[(key >> shift) & ((1 << FAN_BITS) - 1)][key] = count
        return node

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Takes out the largest subtrees until ``keep`` phrases are left; each is a run of sorted keys and their counts."""
        tables = [list(_tables(child)) for child in self.root]
        sizes = [sum(map(len, t)) for t in tables]
        for number in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
            if self.size <= keep:
                return
            keys = np.concatenate([np.fromiter(t.keys(), np.uint64, len(t)) for t in tables[number]])
            counts = np.concatenate([np.fromiter(t.values(), np.int64, len(t)) for t in tables[number]])
            self.root[number] = Counter()
            self.size -= sizes[number]
            order = np.argsort(keys)
            yield keys[order], counts[order]


def _tables(node) -> Iterator[Counter]:
    if isinstance(node, list):
        for child in node:
            yield from _tables(child)
    else:
        yield node


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")  # runs are sorted already, which makes this a merge
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class KeyFilter:
    """A bit for every key: set for all frequent phrases, and by chance for few others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = mix(keys) % np.uint64(FILTER_BITS)
        return (self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _possible(words: Words, n: int, shorter: KeyFilter | None) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``n`` words whose first and last ``n - 1`` words are frequent phrases."""
    at, keys = words.keys(n)
    if shorter is None:
        return at, keys
    begins, parts = words.keys(n - 1)
    frequent = np.zeros(len(words.starts) + 1, bool)
    frequent[begins] = shorter.holds(parts)
    good = frequent[at] & frequent[at + 1]
    return at[good], keys[good]


def frequent_phrases(texts: DataFrame, n: int, shorter: KeyFilter | None, least: int) -> KeyFilter:
    """The filter that holds every phrase of ``n`` words with ``least`` occurrences or more.

    Each task counts in a trie and spills sorted runs, cut by the first word and some bits of
    the others, so that the phrases of one very common word are merged in many tasks.
    """
    spark = texts.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions())
    known = spark.sparkContext.broadcast(shorter)  # of a fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            for block in text_blocks(batch):
                trie.add(_possible(Words.of(block), n, known.value)[1])
                if trie.size > HELD:
                    yield from map(runs, trie.spill(HELD // 2))
        yield from map(runs, trie.spill(0))

    def runs(subtree: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        keys, counts = subtree
        part = (mix(keys >> np.uint64(56 - FIRST_WORD_BITS)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        numbers, first = np.unique(part[order], return_index=True)
        cut = lambda values: [v.tobytes() for v in np.split(values[order], first[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(cut(keys), pa.binary()), pa.array(cut(counts.astype(np.uint32)), pa.binary())], ["part", "keys", "counts"]
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = _summed(np.zeros(0, np.uint64), np.zeros(0, np.int64)), [], 0

        def fold():
            keys, counts = zip(total, *held)
            return _summed(np.concatenate(keys), np.concatenate(counts))

        for batch in batches:
            for keys, counts in zip(batch.column(1), batch.column(2)):
                held.append((np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)))
                size += len(held[-1][0])
            if size > max(HELD, len(total[0])):
                total, held, size = fold(), [], 0
        keys, counts = fold()
        place = mix(keys[counts >= least]) % np.uint64(FILTER_BITS)
        piece = (place // np.uint64(SLICE_BITS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(place.astype(np.int64))], ["slice", "place"])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            pieces, places = (np.asarray(c) for c in batch.columns)
            for piece in np.unique(pieces).tolist():
                mine = found.setdefault(piece, np.zeros(SLICE_BITS, bool))
                mine[places[pieces == piece] % SLICE_BITS] = True
        packed = [np.packbits(v, bitorder="little").tobytes() for v in found.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(packed, pa.binary())], ["slice", "bits"])

    merged = texts.mapInArrow(count, "part int, keys binary, counts binary").repartition(parts, "part").mapInArrow(merge, "slice int, place long")
    whole = np.zeros((FILTER_BITS // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    for row in merged.repartition(len(whole), "slice").mapInArrow(bits, "slice int, bits binary").collect():
        whole[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return KeyFilter(whole.reshape(-1))


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, phrase, n): occurrences of every word, and of every longer phrase with ``least`` of them or more.

    Longer phrases are first looked for by 64-bit keys, length by length, as a
    frequent phrase has frequent parts. What may be frequent is then counted by
    its words, so the result does not depend on keys being distinct.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    filters: list[KeyFilter | None] = [None]
    for n in range(2, longest + 1):
        filters.append(frequent_phrases(texts, n, filters[-1], least))
    known = spark.sparkContext.broadcast(filters[1:])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for block in text_blocks(batch):
                _count_words(Words.of(block), known.value, counts)
                if len(counts) > SPELT:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    rows = texts.mapInArrow(count, "lang string, words int, phrase string, n long")
    return rows.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("words") == 1) | (F.col("n") >= least))


def _count_words(words: Words, filters: list[KeyFilter], counts: Counter) -> None:
    """Adds the words of a block and its phrases that pass the filters, spelt out, to ``counts``."""
    text = words.data.tobytes()
    spelt = [text[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist())]
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in spelt), np.int64, len(spelt))
    names = list(number)
    for n, held in enumerate([None, *filters], 1):
        at, keys = words.keys(n)
        at = at if held is None else at[held.holds(keys)]
        rows = np.stack([words.language[at], *(ids[at + k] for k in range(n))])
        order = np.lexsort(rows)
        rows = rows[:, order]
        first = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[: rows.shape[1]])
        found = np.diff(np.append(first, rows.shape[1])).tolist()
        for (language, *phrase), times in zip(rows[:, first].T.tolist(), found):
            counts[words.languages[language], n, b" ".join([names[i] for i in phrase])] += times


def _counted(counts: Counter) -> pa.RecordBatch:
    languages, lengths, phrases = zip(*counts) if counts else ((), (), ())
    columns = [pa.array(languages, pa.string()), pa.array(lengths, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, contained: int = CONTAINED, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose words belong together.

    Texts are lower-cased (A-Z) and split at punctuation and line breaks, then into words at spaces and tabs.
    A phrase with ``a`` occurrences is cut in two parts with ``l`` and ``r``
    occurrences so that its score, 1000000 a a / (l r) rounded down, is least. Phrases with
    ``contained`` % of their occurrences or more in one longer phrase are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score, best first; equal scores go by a, then by the phrase's bytes. A null lang is
    a language of its own, 'und'; null and empty texts have no words; repeated rows
    count each time; an empty table gives an empty result. Other columns are ignored.
    """
    counts = stage(phrase_counts(docs, longest, least), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("_w"))
    part = lambda start, length: F.array_join(F.slice("_w", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("_l"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("_r"))
    for side in ("l", "r"):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(f"_{side}"), F.col("n").alias(side)), ["lang", f"_{side}"])
    exact = lambda column: F.col(column).cast("decimal(18,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    cuts = cuts.withColumn("score", score.cast("long"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("_s"))

    inner = phrases.where("words > 2").withColumn("_n", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("_at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_n") + 1)))
    around = inner.groupBy("lang", part(F.col("_at"), F.col("_n")).alias("phrase")).agg(F.max("a").alias("_longer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"_longer is null or 100 * _longer < {int(contained)} * a"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = alone.select("lang", "phrase", "a", "_s.l", "_s.r", "_s.score").withColumn("_salt", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "_salt"], ["lang"]):  # the best of each share first, so no task sorts a whole language
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return rows.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
