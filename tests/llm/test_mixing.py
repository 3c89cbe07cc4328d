"""Raked shares and the draw."""

import numpy as np

import pytest

from rentbook.llm import mixing
from rentbook.llm.mixing import mixed, rake, with_probability


def test_all_margins_are_met():
    rng = np.random.default_rng(0)
    a, b = np.divmod(np.arange(20), 5)
    tokens = rng.random(20) * 100
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.full(5, 0.2)]
    w = rake([a, b], tokens, targets) * tokens
    assert np.allclose(np.bincount(a, w) / w.sum(), targets[0]) and np.allclose(np.bincount(b, w) / w.sum(), targets[1])


def plain_targets(tokens):
    whole = sum(tokens.values())
    own = {v: t / whole for v, t in tokens.items()}
    tempered = sum(o ** mixing.TEMPER for o in own.values())
    share = {v: min(o ** mixing.TEMPER / tempered, o * mixing.MAX_GROWTH) for v, o in own.items()}
    return {v: x / sum(share.values()) for v, x in share.items()}


@pytest.mark.parametrize("memory_cells", [mixing.MEMORY_CELLS, 0])
def test_the_standard_mix_meets_every_margin(spark, sf001, monkeypatch, memory_cells):
    monkeypatch.setattr(mixing, "MEMORY_CELLS", memory_cells)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = with_probability(docs).select("source", "lang", "topic", "tokens", "probability").collect()
    drawn = sum(r.tokens * r.probability for r in rows)
    assert drawn > 0.4 * sum(r.tokens for r in rows)
    for margin in mixing.MARGINS:
        before, after = {}, {}
        for r in rows:
            before[r[margin]] = before.get(r[margin], 0) + r.tokens
            after[r[margin]] = after.get(r[margin], 0) + r.tokens * r.probability
        for value, share in plain_targets(before).items():
            assert abs(after[value] / drawn / share - 1) < 0.01


def made_up_docs(spark):
    rows = [(i, "word " * 40 + (" | cell" if i % 5 == 0 else ""), "web" if i % 3 else "book", "en" if i % 4 else "de", i)
            for i in range(6000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens long")


def test_sample_has_the_target_shares(spark):
    docs = made_up_docs(spark)
    left = mixed(docs, {"source": {"web": 0.5, "book": 0.5}, "lang": {"en": 0.6, "de": 0.4}})
    assert left.columns == docs.columns
    rows = left.collect()
    assert len(rows) > 1500 and all(r.tokens == r.doc_id for r in rows)
    assert abs(np.mean([r.source == "web" for r in rows]) - 0.5) < 0.04
    assert abs(np.mean([r.lang == "de" for r in rows]) - 0.4) < 0.04


@pytest.mark.parametrize("memory_cells", [mixing.MEMORY_CELLS, 0])
def test_every_value_has_its_own_share(spark, monkeypatch, memory_cells):
    monkeypatch.setattr(mixing, "MEMORY_CELLS", memory_cells)
    rows = [(i, "word " * (1 + i % 7), f"site{i % 300}" if i % 301 else None, "en" if i // 300 % 2 else "de") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    sources = {r[2] for r in rows}
    wanted = {s: 1.0 + (s is None) + (s == "site7") for s in sources}
    got = with_probability(docs, {"source": wanted}).collect()
    drawn = dict.fromkeys(sources, 0.0)
    for r in got:
        drawn[r.source] += r.tokens * r.probability
    whole = sum(drawn.values())
    assert len(got) == len(rows) and len(sources) == 301
    assert all(abs(drawn[s] / whole * sum(wanted.values()) / wanted[s] - 1) < 1e-3 for s in sources)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, "", "a", ""), (3, "x" * 100000, "b", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = with_probability(docs).collect()
    assert len(got) == 4 and all(0 < r.probability <= 1 for r in got)
    assert mixed(docs.limit(0)).count() == 0
