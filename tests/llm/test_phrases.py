"""Phrase mining against a plain in-memory version."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rentbook.llm import phrases
from rentbook.llm.phrases import collocations, count_tiles


def plain(rows, min_count, longest):
    counts = {}
    for lang, text in rows:
        seen = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            ws = re.findall("[^ \t]+", piece)
            seen.update(tuple(ws[i:i + k]) for k in range(1, longest + 1) for i in range(len(ws) - k + 1))
    found = set()
    for lang, seen in counts.items():
        n = sum(c for p, c in seen.items() if len(p) == 1)
        frequent = {p: c for p, c in seen.items() if c >= min_count and len(p) > 1}
        for p, a in frequent.items():
            if any(c >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, c in frequent.items()):
                continue
            score, k = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            found.add((lang, " ".join(p), a, seen[p[:k]], seen[p[k:]], n, score))
    return found


def made_up_texts():
    rng = random.Random(8)
    vocabulary = ["New", "york", "the", "Ünder", "a", "b\x1c", "city\tof", "x,", "of.", "\n", "und", "-1", ""]
    texts = [(rng.choice(["en", "de", None]), " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(40))))
             for _ in range(200)]
    return texts + [("en", "one two three four five six seven")] * 6 + [("fr", None), ("fr", ""), ("en", "a " * 50_000)]


@pytest.mark.parametrize("min_count,longest,part", [(5, 5, 1 << 21), (3, 3, 7), (10**6, 5, 1 << 21)])
def test_matches_plain_version(spark, monkeypatch, min_count, longest, part):
    monkeypatch.setattr(phrases, "PART", part)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n int").repartition(4)
    got = [tuple(r) for r in collocations(docs, min_count, longest).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, min_count, longest)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_full_and_thin_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(2)
    pairs = rng.integers(0, 3000, (2, 4000))
    pairs[:, :3000] //= 100
    expected = dict(zip(*np.unique(pairs[0] << 32 | pairs[1], return_counts=True)))
    for full in (1, 500, 10**6):
        monkeypatch.setattr(phrases, "FULL_TILE", full)
        keys, counts = count_tiles(*pairs)
        assert len(set(keys)) == len(keys)
        assert dict(zip(keys, counts)) == expected
