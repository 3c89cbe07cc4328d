"""Shared-line removal against a plain in-memory version."""

import random
from collections import Counter

from rentbook.llm.line_dedup import without_shared_lines

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def plain(texts, min_documents, min_chars=1):
    lines = [(t or "").split("\n") for t in texts]
    seen = Counter(k for ls in lines for k in {key(x) for x in ls} if len(k) >= min_chars)
    kept = [[x for x in ls if not seen[key(x)] >= min_documents] for ls in lines]
    return [(len(ls), len(ls) - len(k), "\n".join(k)) for ls, k in zip(lines, kept)]


def made_up_texts():
    rng = random.Random(3)
    shared = ["Read  more", " READ  more\t", "Über uns", "über uns", "", "  ", "x", "*" * 3000, "a "]
    texts = ["\n".join(rng.choice(shared) if rng.random() < 0.5 else f"line {rng.random()}" for _ in range(rng.randrange(9)))
             for _ in range(120)]
    return texts + [None, "", "\n", "x\n", "\n".join(["x"] * 3000), "Read  more"] + texts[:5]


def test_matches_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_lines int").repartition(5)
    for min_documents, min_chars, bits in ((10, 1, 1 << 20), (2, 5, 1 << 17)):
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in without_shared_lines(
            docs, min_documents, min_chars, filter_bits=bits).collect()}
        assert [got[i] for i in range(len(texts))] == plain(texts, min_documents, min_chars)


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(5, "a\nb\nA"), (2, "c\na\na"), (None, "a"), (9, None), (9, None)],
                                 "doc_id long, text string")
    got = without_shared_lines(docs, 2, keep_first=True, filter_bits=1 << 17).collect()
    assert sorted(((r.doc_id or 0), r.n_dropped, r.text) for r in got) == [
        (0, 1, ""), (2, 1, "c\na"), (5, 2, "b"), (9, 0, ""), (9, 0, "")]


def test_first_occurrence_stays_without_ids(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nc"), (None, "a\nd")], "doc_id long, text string")
    got = without_shared_lines(docs, 2, keep_first=True, filter_bits=1 << 17).collect()
    assert sorted(r.n_dropped for r in got) == [0, 1, 1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_shared_lines(docs, filter_bits=1 << 17).count() == 0
