import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"


def prose(seed: int, words: int) -> str:
    """Random words, made up for the tests."""
    rng = random.Random(seed)
    text = " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(1, 8))) for _ in range(words))
    return text.replace(" a", ".\nA").replace(" e", ", E")


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Nulls, empty and very long texts, exact copies, near copies and shared passages, made up for the tests."""
    base, passage = prose(1, 120), prose(2, 40)
    texts = {3: base, 5: base.replace(" ", "  \t"), 8: base + " one more", 13: "other words " + base, 21: None, 22: "", 23: " \n "}
    texts |= {30: prose(3, 30) + passage + prose(4, 30), 31: prose(5, 50) + passage, 32: passage * 3, 33: "é" * 120, 34: "é" * 150}
    texts |= {40: "word", 41: "Word", 42: "two words", 43: prose(6, 30_000), 44: "12 ½ <|endoftext|> it's, a.b", 45: "x" * 99}
    return texts | {50 + i: prose(50 + i, 20 + i) for i in range(30)}


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts, dealt over some partitions, with other columns whose names operators use for results."""
    rows = [(i, t, "en" if i % 2 else None, None, None, "mine", "mine") for i, t in odd_texts.items()]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def null_ids(spark):
    """Two rows without an id, and one row that is there twice."""
    rows = [(i, t, "en", None, None, None, None) for i, t in [(None, prose(9, 60)), (None, None), (7, prose(8, 60)), (7, prose(8, 60))]]
    return spark.createDataFrame(rows, SCHEMA)
