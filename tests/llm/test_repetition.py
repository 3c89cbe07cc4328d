"""Repetition measures against direct counts."""

import random
import re

import numpy as np

from rentbook.llm.repetition import RepetitionRules, judged, measure, repeat_lengths

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_lengths(words):
    def common(i, j):
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        return n
    return [max((common(i, j) for j in range(len(words)) if j != i), default=0) for i in range(len(words))]


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    inside = {i + k for i, n in enumerate(plain_lengths(words)) if n >= 8 for k in range(n)}
    spans = [i for i in sorted(inside) if i - 1 not in inside]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated),
            sum(len(words[i]) for i in inside), max(plain_lengths(words), default=0), spans)


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a a", "x y z " * 30, "é<b>&\x85 ü\n\né<b>&\x85 ü\n \n \n", "same\r\nsame\r\n\x1c\n\x1c"]
    for size in (2, 3, 9, 50):
        for n in (5, 40, 120):
            words = [f"w{rng.randrange(size)}" for _ in range(n)]
            part = words[:20]
            texts += [" ".join(words), " ".join(words + part + ["end"] + part), "\n".join(words)]
    return texts


def test_repeat_lengths_stay_inside_texts():
    words = [1, 2, 3, 1, 2, 3, 1, 2, 3, 1, 2, 4]
    got = repeat_lengths(np.array(words), np.array([0] * 6 + [1] * 6))
    assert got.tolist() == plain_lengths(words[:6]) + plain_lengths(words[6:])
    assert repeat_lengths(np.array([], int), np.array([], int)).tolist() == []


def test_measures_equal_direct_counts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for r in judged(docs).collect():
        m = r.repetition
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, m.covered_chars,
                m.longest_repeat, [s.start for s in m.repeats]) == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words)


def test_verdict():
    prose = [b"%d" % i for i in range(400)]
    texts = [b" ".join(prose), b" ".join(prose[:300] + prose[:50]), b" ".join(prose * 2)]
    m = measure(texts, RepetitionRules())
    assert m["covered_chars"].tolist()[0] == 0
    assert m["longest_repeat"].tolist() == [0, 50, 400]
    assert m["repeats"][1] == [{"start": 0, "words": 50}, {"start": 300, "words": 50}]
