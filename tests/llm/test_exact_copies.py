"""Exact copies against a plain in-memory version."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentbook.llm.exact_copies import copies, golomb_coded, golomb_decoded


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        bare = text.translate({ord(c): None for c in " \t\n\x0b\x0c\r"})
        groups[bare].append((-len(text), doc_id is None, doc_id))
    return Counter((doc_id, min(g)[2], len(g), n == 0, hashlib.sha256(bare.encode()).hexdigest())
                   for bare, g in groups.items()
                   for n, (_, _, doc_id) in enumerate(sorted(g, key=lambda x: (x[:2], x[2] or 0))))


def odd_texts():
    rng = random.Random(4)
    texts = ["a b", "ab", "a b", "A b", "", "  ", None, "\n", "ü" * 9, "ü " * 9, "x" * 100_000, "x " * 100_000, "\x1c", "\x0b"]
    rows = [(i, rng.choice(texts) if i % 3 else f"text {i // 2}") for i in range(300)]
    return rows + rows[:5] + [(None, "ab"), (None, "ab"), (None, "alone"), (-5, "a b"), (2**63 - 1, " a  b "), (-2**63, "only")]


@pytest.mark.parametrize("spread", [16, 1])
def test_matches_plain_version(spark, spread):
    rows = odd_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, group_size int").repartition(7)
    assert Counter(tuple(r) for r in copies(df, spread).collect()) == plain(rows)


def test_empty_table(spark):
    assert copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_coded_hashes_survive():
    rng = np.random.default_rng(1)
    for values in ([0], [5], [0, 0, 1, 1], [2**31 - 1], np.sort(rng.integers(0, 2**31, 5000)), np.arange(300)):
        assert golomb_decoded(*golomb_coded(np.array(values, np.int64))).tolist() == list(values)
