"""Quality rules on repetition inside a document, by a suffix array over its words.

The suffixes of many texts are sorted together by prefix doubling: classes of equal
1, 2, 4, ... words are refined, and a suffix leaves as soon as its prefix is unique,
so ordinary prose costs about two sorts. A separator word of its own ends every text,
hence no match crosses texts. Longest common prefixes of neighbouring suffixes then
give the longest repeat that starts at each word; together they are the maximal
repeated substrings. Their spans are united to find the repeated share of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.llm.texts import documents, text_slices


@dataclass(frozen=True)
class RepetitionRules:
    #: A text with fewer words fails.
    min_words: int = 10
    #: Length in words of the window that counts as repeated, and the percentage of a
    #: text's words in such windows above which it fails.
    window_words: int = 5
    max_window_percent: int = 20
    #: Maximal repeated substrings count from this many words on.
    min_repeat_words: int = 8
    #: Largest share of the characters of all words inside them.
    max_covered: float = 0.2
    #: Longest single repeat, in words.
    max_repeat_words: int = 100


#: Bytes of text sorted together.
SORTED_BYTES = 1 << 20
#: Byte classes: 1 starts a character, 2 is one of #*$%&|<>, 4 is ASCII white space.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[b for b in range(256) if b & 0xC0 != 0x80]] = 1
_CLASS[list(b"#*$%&|<>")] |= 2
_CLASS[list(b" \t\n\x0b\x0c\r")] = 4


def repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every position the length of the longest word sequence that starts there
    and also starts elsewhere in the same text.

    ``words`` holds word numbers and ``text`` the text each belongs to, ascending."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(text)) + 1))
    # one separator after every text, with a word number that occurs once
    where = np.arange(n) + np.searchsorted(first, np.arange(n), side="right") - 1
    size = n + len(first)
    rank = np.full(size, -1, np.int64)
    order = np.argsort(text * (int(words.max()) + 1) + words, kind="stable")
    key = (text * (int(words.max()) + 1) + words)[order]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    rank[where[order]] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[rank < 0] = np.arange(n, size)
    levels, step = [rank.copy()], 1
    active = where[order][~(new & np.append(new[1:], True))]
    while len(active):
        key = rank[active] * size + rank[active + step]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        head = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        old = rank[active]
        start = np.concatenate(([True], old[1:] != old[:-1]))
        base = np.maximum.accumulate(np.where(start, np.arange(len(key)), 0))
        rank = rank.copy()
        rank[active] = old + head - base
        levels.append(rank)
        active = active[~(new & np.append(new[1:], True))]
        step *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    a, b = suffixes[:-1], suffixes[1:]
    close = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[close], b[close]
    common = np.zeros(len(close), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(a + common, size - 1)] == levels[k][np.minimum(b + common, size - 1)]
        common += same << k
    longest = np.zeros(size, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest[where]


def covered(lengths: np.ndarray, at_least: int) -> np.ndarray:
    """Positions inside some repeat of ``at_least`` words."""
    starts = np.flatnonzero(lengths >= at_least)
    change = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[starts], -1)
    return np.cumsum(change[:-1]) > 0


def windows_covered(lengths: np.ndarray, width: int) -> np.ndarray:
    """Positions inside a window of ``width`` words that is found again."""
    return covered(np.where(lengths >= width, width, 0), width)


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(total[np.concatenate(([0], ends))])


def measure(texts: list[bytes], rules: RepetitionRules) -> dict[str, np.ndarray | list]:
    """The measures of ``repetition_measures`` for every text."""
    lists = [t.split() for t in texts]
    counts = np.array([len(x) for x in lists], np.int64)
    number: dict[bytes, int] = {}
    words = np.fromiter((number.setdefault(w, len(number)) for x in lists for w in x), np.int64, int(counts.sum()))
    sizes = np.fromiter((len(w.decode()) for w in number), np.int64, len(number))
    text, ends = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts)
    lengths = repeat_lengths(words, text)
    inside = covered(lengths, rules.min_repeat_words)
    kind = _CLASS[np.frombuffer(b"".join(texts), np.uint8)]
    byte_ends = np.cumsum([len(t) for t in texts])
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text, lengths)
    chars = sizes[words] if len(words) else words
    label = np.concatenate(([-1], np.where(inside, text, -1), [-1]))
    starts = np.flatnonzero(inside & (label[1:-1] != label[:-2]))
    stops = np.flatnonzero(inside & (label[1:-1] != label[2:])) + 1
    spans: list[list[dict]] = [[] for _ in texts]
    for t, a, b in zip(text[starts].tolist(), starts.tolist(), stops.tolist()):
        begin = int(ends[t] - counts[t])
        spans[t].append({"start": a - begin, "words": b - a})
    return {
        "n_words": counts,
        "word_chars": _sums((kind & 1) != 0, byte_ends),
        "n_symbols": _sums((kind & 2) != 0, byte_ends),
        "n_dup_lines": [duplicate_lines(t) for t in texts],
        "n_repeat_words": _sums(windows_covered(lengths, rules.window_words), ends),
        "covered_chars": _sums(np.where(inside, chars, 0), ends),
        "longest_repeat": longest,
        "repeats": spans,
    }


MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "covered_chars bigint, longest_repeat bigint, repeats array<struct<start:int,words:int>>")


def repetition_measures(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """``docs`` with a struct column ``repetition`` measured on the whole ``text``:
    words, characters in words, symbols, duplicate lines, words in repeated windows,
    characters and spans (in words) of the united maximal repeats, the longest one.
    A null or empty text has zeros and no spans. Words are split at ASCII white space."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())]))

    @F.arrow_udf(f"struct<{', '.join(x.replace(' ', ':', 1) for x in MEASURES.split(', '))}>")
    def repetition(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [measure(run, rules) for run in text_slices(batch, SORTED_BYTES)]
            names = list(parts[0]) if parts else []
            yield pa.StructArray.from_arrays(
                [pa.array([x for p in parts for x in p[n]], span) if n == "repeats"
                 else pa.array(np.concatenate([p[n] for p in parts]), pa.int64()) for n in names], names)

    return docs.withColumn("repetition", repetition("text"))


def judged(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """``docs`` with ``repetition``, ``base_failed`` (too few words, or too many in
    repeated windows) and ``kept`` (also within the limits on maximal repeats)."""
    r = F.col("repetition")
    base = (r.n_words < rules.min_words) | (100 * r.n_repeat_words > rules.max_window_percent * r.n_words)
    method = (r.covered_chars <= rules.max_covered * r.word_chars) & (r.longest_repeat <= rules.max_repeat_words)
    return repetition_measures(docs, rules).withColumns({"base_failed": base, "kept": ~base & method})


def document_repetition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    found = judged(documents(spark, base_dir, "doc_id", "text"))
    return found.select("doc_id", "repetition.n_words", "repetition.word_chars", "repetition.n_symbols",
                        "repetition.n_dup_lines", "repetition.n_repeat_words", "base_failed", "kept",
                        "repetition.covered_chars", "repetition.longest_repeat")
