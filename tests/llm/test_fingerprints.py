"""Paragraph sketches against plain sets of paragraphs."""

import re
import zlib

from pyspark.sql import functions as F

from keelson.llm import paragraph_sketch


def parts(text: str) -> set[str]:
    found = set()
    for part in filter(None, re.split(r"\n+|(?<=[.!?]) +", text)):
        if len(part) <= 400:
            found.add(part)
            continue
        run = ""
        for word in re.split(r"(?<=\s)(?=\S)", part, flags=re.ASCII):
            run += word
            if zlib.crc32(word.encode()) % 16 == 0:
                found |= shares(run)
                run = ""
        found |= shares(run)
    return found


def shares(run: str) -> set[str]:
    found = set()
    while run:
        spaces = [i + 1 for i, c in enumerate(run[:200]) if c in " \t\r\f\v"]
        end = len(run) if len(run) <= 200 else max(spaces, default=200)
        found.add(run[:end])
        run = run[end:]
    return found


def likeness(a: str, b: str) -> float:
    one, two = parts(a), parts(b)
    return len(one & two) / len(one | two) if one | two else 1.0


def test_versions_and_neighbours(odd_docs, odd_texts):
    found = {r.doc_id: r for r in paragraph_sketch.compare_versions(odd_docs).collect()}
    order = sorted(odd_texts, reverse=True)
    assert found.keys() == odd_texts.keys()
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = odd_texts[i] or "", odd_texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[i].edited == edited
        assert abs(found[i].near_edited - likeness(text, edited)) < 1e-9
        assert abs(found[i].near_next - likeness(text, other)) < 1e-9
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (likeness(text, edited) == 1)


def test_long_texts_without_sentence_ends(spark):
    """An edited version keeps its first half, and an inserted word changes only what is near it. Texts made up for the test."""
    words = " ".join(f"word{i * i % 1009}" for i in range(500))
    texts = {1: "spam " * 300, 2: "字" * 500 + "林" * 700, 3: words, 4: "new " + words, 5: "An end."}
    found = {r.doc_id: r for r in paragraph_sketch.compare_versions(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, after in ((4, 3), (3, 2), (2, 1), (1, 5)):
        assert found[i].near_edited > 0.2
        assert abs(found[i].near_edited - likeness(texts[i], found[i].edited)) < 1e-9
        assert abs(found[i].near_next - likeness(texts[i], texts[after])) < 1e-9
    assert found[4].near_next > 0.8


def test_few_differences_are_read_from_the_sketches(spark):
    """Digests are only counted then: here they are all the same, made up for the test."""
    texts = spark.createDataFrame([("\n".join(map(str, range(40))), "\n".join(map(str, range(2, 40))))], "a string, b string")
    digests = texts.select(*(paragraph_sketch.paragraphs(F.col(c)).alias(c) for c in "ab"))
    pair = F.struct(
        *(F.transform(c, lambda d: F.struct(F.lit(1).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))).alias(c) for c in "ab"),
        *(paragraph_sketch.sketch(F.col(c), paragraph_sketch.CELLS[0]).alias(f"{c}_sketch") for c in "ab"),
    )
    assert digests.select(pair.alias("pair")).select(paragraph_sketch.likeness(F.col("pair"))).first()[0] == 38 / 40


def test_null_ids_one_row_and_none(null_ids, no_docs):
    assert len(paragraph_sketch.compare_versions(null_ids).collect()) == 4
    only = paragraph_sketch.compare_versions(null_ids.where("doc_id is null and text is not null")).first()
    assert only.near_next == 1.0
    assert paragraph_sketch.compare_versions(no_docs).collect() == []


def test_successors_over_many_ranges(spark, monkeypatch):
    """More ranges than the fewest, chosen by some of the ids, with gaps and negative ids, made up for the test."""
    monkeypatch.setattr(paragraph_sketch, "RANGE_ROWS", 5)
    monkeypatch.setattr(paragraph_sketch, "BOUND_ROWS", 900)
    ids = [i * i * (-1) ** i for i in range(2_000)]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(6)
    found = {r.doc_id: r.next_text for r in paragraph_sketch.with_next_text(docs).collect()}
    order = sorted(ids, reverse=True)
    assert found == {i: str(after) for i, after in zip(order, order[1:] + order[:1])}
