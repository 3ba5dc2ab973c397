"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests, in Spark SQL expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = (18, 54, 162)  # a sketch that cannot be peeled is made anew in the next size
STRATUM = 3  # paragraphs of a long text that share a sketch, on average
PEELING_ROUNDS = 12
LONG = 400  # characters; a sentence or line with more is cut into shares
SHARE = 200  # characters of the longest share
SHARE_WORDS = 16  # one word in so many ends a share
RANGES = (256, 16_384)  # of doc_id, for finding each document's successor: the fewest and the most
RANGE_ROWS = 100_000  # documents of a range, between these limits
BOUND_ROWS = 1_000_000  # documents whose ids choose where ranges end
LOWEST_ID = -(1 << 63)


def paragraphs(text: Column) -> Column:
    """Distinct digests (n = 1, key, and a check of the key) of a text's paragraphs.

    Paragraphs are cut after each sentence, and what is still long into shares.
    """
    whole = F.filter(F.split(text, r"\n+|(?<=[.!?]) +"), lambda p: p != "")

    def cut(parts: Column) -> Column:
        shares = F.flatten(F.transform(parts, lambda p: F.when(F.length(p) > LONG, _shares(p)).otherwise(F.array(p))))
        return F.when(F.exists(parts, lambda p: F.length(p) > LONG), shares).otherwise(parts)

    parts = F.array_distinct(_bound(whole, cut))
    return F.transform(parts, lambda p: F.struct(F.lit(1).alias("n"), F.xxhash64(p).alias("key"), F.xxhash64(F.xxhash64(p)).alias("check")))


def _shares(part: Column) -> Column:
    """Cuts a text without line breaks after words chosen by their checksum, so that an edit moves only the cuts near it.

    Where no such word comes in time, as when one word repeats or there are no
    spaces, a share ends after ``SHARE`` characters, between words if it can.
    """
    words = F.split(part, r"(?<=\s)(?=\S)")
    marked = F.transform(words, lambda w: F.when(F.crc32(w) % SHARE_WORDS == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    within = F.lit(rf"(?s).{{1,{SHARE}}}(?:(?<=\s)|\z)|.{{1,{SHARE}}}")
    runs = F.split(F.array_join(marked, ""), "\n")
    return F.flatten(F.transform(runs, lambda r: F.regexp_extract_all(r, within, F.lit(0))))


def sketch(digests: Column, cells: int) -> Column:
    """Cells of (n, key, check): each digest is added to one cell in each third of them."""
    size = cells // 3
    empty = F.expr("named_struct('n', 0, 'key', 0L, 'check', 0L)")

    def third(bits: int) -> Column:
        def cell(number: Column) -> Column:
            here = F.filter(digests, lambda d: F.pmod(F.shiftrightunsigned(d["key"], bits), F.lit(size)) == number)
            return F.aggregate(here, empty, lambda total, d: _combined(total, d["n"], d))

        return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), cell)

    return F.concat(third(0), third(20), third(40))


def _combined(cell: Column, sign: Column, other: Column) -> Column:
    return F.struct(
        (cell["n"] + sign).alias("n"),
        cell["key"].bitwiseXOR(other["key"]).alias("key"),
        cell["check"].bitwiseXOR(other["check"]).alias("check"),
    )


def subtract(left: Column, right: Column) -> Column:
    """Cell by cell: digests that both sketches hold cancel out."""
    return F.zip_with(left, right, lambda a, b: _combined(a, -b["n"], b))


def peeled(difference: Column, cells: int) -> Column:
    """How many digests a difference of sketches holds, found by peeling; null if it cannot be peeled.

    A cell with a single digest gives it away; taking it out of its other cells
    uncovers more, until every cell is empty.
    """

    def take(state: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"]))
        return _bound(F.array_distinct(single), lambda found: remove(state, found))

    def remove(state: Column, found: Column) -> Column:
        return F.when(
            F.size(found) > 0,
            F.struct(
                subtract(state["cells"], sketch(found, cells)).alias("cells"),
                (state["found"] + F.size(found)).alias("found"),
                F.lit(False).alias("done"),
            ),
        ).otherwise(F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("done")))

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"), F.lit(False).alias("done"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)),
        start,
        lambda state, _: F.when(state["done"], state).otherwise(take(state)),
        lambda state: F.when(~F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), state["found"]),
    )


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def likeness(texts: Column) -> Column:
    """Jaccard likeness of two texts' paragraph digests, from what peeling their sketches' difference recovers.

    ``texts`` holds the digests ``a`` and ``b`` and their smallest sketches
    ``a_sketch`` and ``b_sketch``. If these differ in too much to be peeled, the
    texts are sketched anew in strata of about ``STRATUM`` digests. Should the
    largest sketch fail too, the stratum's digests are compared themselves.
    Two texts without paragraphs are alike.
    """

    def differing(pair: Column) -> Column:
        tries = [peeled(subtract(sketch(pair["a"], cells), sketch(pair["b"], cells)), cells) for cells in CELLS]
        direct = F.size(F.array_except(pair["a"], pair["b"])) + F.size(F.array_except(pair["b"], pair["a"]))
        return F.coalesce(*tries, direct)

    def over_parts(pair: Column, parts: Column, bits: int, use) -> Column:
        def one(number: Column) -> Column:
            own = lambda d: F.pmod(F.shiftrightunsigned(d["check"], bits), parts) == number
            return _bound(F.struct(F.filter(pair["a"], own).alias("a"), F.filter(pair["b"], own).alias("b")), use)

        return F.aggregate(F.sequence(F.lit(0), parts - 1), F.lit(0), lambda total, number: total + one(number))

    def over_strata(pair: Column) -> Column:
        # Dealt in two steps, so that a long text is not read once for each of its strata.
        strata = F.greatest(F.size(pair["a"]), F.size(pair["b"])) / STRATUM
        parts = F.greatest(F.ceil(F.sqrt(strata)), F.lit(1)).cast("int")
        return over_parts(pair, parts, 0, lambda part: over_parts(part, parts, 32, differing))

    different = F.coalesce(peeled(subtract(texts["a_sketch"], texts["b_sketch"]), CELLS[0]), over_strata(texts))
    return _bound(
        F.struct((F.size(texts["a"]) + F.size(texts["b"])).alias("all"), different.alias("different")),
        lambda n: F.when(n["all"] == 0, F.lit(1.0)).otherwise((n["all"] - n["different"]) / (n["all"] + n["different"])),
    )


def fingerprint(smallest: Column) -> Column:
    """The smallest sketch as text: n:key:check for each cell, in hexadecimal."""
    cells = F.transform(smallest, lambda c: F.concat_ws(":", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"])))
    return F.array_join(cells, " ")


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): the next document in descending doc_id; after the last comes the first.

    Texts are dealt by ranges of doc_id, more of them the more documents there
    are. The first document of each range also goes to the range before it, so
    that no range needs to see another. Where ranges end makes no difference to
    the result; it is chosen by some of the ids only.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("place"))
    size = docs.count()
    ranges = min(max(RANGES[0], size // RANGE_ROWS), RANGES[1])
    some = rows if size <= BOUND_ROWS else rows.sample(BOUND_ROWS / size, seed=1)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(some.agg(F.percentile_approx("place", shares, 4 * RANGES[1])).first()[0] or [LOWEST_ID]))
    ranged = rows.withColumn("range", _number_below(bounds, F.col("place")))
    firsts = sorted((r["range"], r["first"]) for r in ranged.groupBy("range").agg(F.max("place").alias("first")).collect())
    first_of, before = [0] * (len(bounds) + 1), [0] * (len(bounds) + 1)  # at most RANGES[1] entries
    for (number, first), (previous, _) in zip(firsts, firsts[1:] + firsts[:1]):
        first_of[number], before[number] = first, previous
    is_first = F.get(_longs(first_of), F.col("range")) == F.col("place")
    guest_of = F.when(is_first, F.get(_longs(before), F.col("range")).cast("int"))
    seats = F.array_compact(F.array(F.struct(F.col("range"), F.lit(False).alias("guest")), F.when(guest_of.isNotNull(), F.struct(guest_of.alias("range"), F.lit(True).alias("guest")))))
    order = Window.partitionBy("range").orderBy("guest", F.desc("place"), "text")
    seated = ranged.select("doc_id", "text", "place", F.inline(seats))
    return seated.withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")


def _longs(values: list[int]) -> Column:
    """A constant array, passed as one text: thousands of literals would slow the optimizer."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _number_below(bounds: list[int], value: Column) -> Column:
    """How many of the ascending ``bounds`` are less than ``value``, by binary search."""
    table = _longs(bounds)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) < value, at + step).otherwise(at))


def edited_text(text: Column, other: Column) -> Column:
    """The text with its second half replaced by as much of the start of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited version of it, and compares both, and the next document.

    Returns doc_id, text, edited, fingerprint, edited_fingerprint, near_edited, near_next
    (likeness from 0 to 1). Null texts count as empty, a null doc_id is the
    smallest, rows that repeat a doc_id follow each other in order of text, and
    an only document is its own successor. An empty table gives an empty result.
    """
    texts = with_next_text(docs).withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    versions = ("text", "edited", "next_text")
    digests = texts.select("doc_id", "text", "edited", *(paragraphs(F.col(c)).alias(f"{c}_parts") for c in versions))
    sketches = digests.select("*", *(sketch(F.col(f"{c}_parts"), CELLS[0]).alias(f"{c}_sketch") for c in versions))
    pairs = F.array(*(
        F.struct(
            F.col("text_parts").alias("a"), F.col(f"{c}_parts").alias("b"),
            F.col("text_sketch").alias("a_sketch"), F.col(f"{c}_sketch").alias("b_sketch"),
        )
        for c in versions[1:]
    ))
    compared = sketches.select("doc_id", "text", "edited", "text_sketch", "edited_sketch", F.transform(pairs, likeness).alias("near"))
    return compared.select(
        "doc_id", "text", "edited",
        fingerprint(F.col("text_sketch")).alias("fingerprint"),
        fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        F.col("near")[0].alias("near_edited"),
        F.col("near")[1].alias("near_next"),
    )
