"""Collocations against a plain count, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelson.llm import phrases


def brute_force(rows, least, top):
    counts, totals, exp = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(zip(*(words[k:] for k in range(n))))
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(100 * b >= 50 * a for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        exp += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(exp)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["The", "the", "of", "New", "york", "é", "naïve", "\x00", "a b", "x" * 40, "state", "|"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "! "]
    made = lambda n: "".join(rng.choice(words) + rng.choice(ends) for _ in range(n))
    rows = [(made(rng.randint(0, 60)), rng.choice(["en", "de", None, ""])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), (" \n ", "en"), (made(20_000), "en"), ("new york city hall " * 30, "en"), ("york", "fr")]


def test_collocations_match_brute_force(spark, texts):
    schema = "doc_id long, text string, lang string, phrase string, n long"
    docs = spark.createDataFrame([(i % 7, t, lang, "mine", None) for i, (t, lang) in enumerate(texts)], schema).repartition(4)
    for top in (2_000, 5):
        got = sorted(tuple(r) for r in phrases.collocations(docs, top=top).collect())
        assert got == brute_force(texts, 10, top)
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_trie_counts_through_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 50)
    rng = np.random.default_rng(2)
    trie, exp, got = phrases.PhraseTrie(), Counter(), Counter()
    for _ in range(20):
        keys = rng.integers(0, 40, 300, dtype=np.uint64) << np.uint64(58) | rng.integers(0, 60, 300, dtype=np.uint64)
        exp.update(keys.tolist())
        trie.add(keys)
        for run, counts in trie.spill(400):
            assert (np.diff(run.astype(object)) > 0).all()
            got.update(dict(zip(run.tolist(), counts.tolist())))
        assert trie.size <= 400
    for run, counts in trie.spill(0):
        got.update(dict(zip(run.tolist(), counts.tolist())))
    assert got == exp and trie.size == 0
