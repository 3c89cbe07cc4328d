"""Near-duplicate groups against a brute-force version over all pairs."""

import random

import xxhash

from rentbook.llm import near_duplicates
from rentbook.llm.components import connected_components

# Texts made up for the tests.
WORDS = "der hund läuft heute über die alte brücke und sieht einen roten vogel im nassen gras".split()


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=2):
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def sample_texts():
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=400)) for _ in range(6)]
    texts = [None, "", " \t\n", "One", "one", "ONE two", "x" * 5000, "  Ä ä"]
    for b in base:
        for _ in range(8):
            words = b.split(" ")
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    return dict(enumerate(texts * 2))


def test_groups_equal_all_pairs(spark, monkeypatch):
    texts = sample_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_groups(want)
    for paired_bucket in (100, 2):  # the second sends nearly all buckets the way of crowded ones
        monkeypatch.setattr(near_duplicates, "PAIRED_BUCKET", paired_bucket)
        got = near_duplicates.near_duplicate_groups(docs).collect()
        assert {r.doc_id: r.simhash % 2**64 for r in got} == want
        assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(texts) - 20


def test_links_of_close_fingerprints(spark, monkeypatch):
    rng = random.Random(1)
    prints = set()
    for _ in range(5):
        p = rng.getrandbits(64)
        for _ in range(30):
            prints.add(p)
            p ^= 1 << rng.randrange(64)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "simhash long")
    for max_bits in (1, 2):
        for paired_bucket in (100, 0):
            monkeypatch.setattr(near_duplicates, "PAIRED_BUCKET", paired_bucket)
            roots = {r.node: r.root for r in connected_components(
                near_duplicates.fingerprint_links(df, max_bits)).collect()}
            expected = plain_groups({s: s % 2**64 for s, in signed}, max_bits)
            assert {s: roots.get(s, s) for s, in signed} == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "A b c d", "y"), (2, "other words stand here", "z"), (1, "A b c d", "y"),
            (None, "a b c d", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    left = near_duplicates.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.simhash) for r in left.collect()) == [(0, "n"), (1, "y"), (2, "z")]


def test_unlike_texts_with_one_id_both_stay(spark):
    boats, rain = "the boats came back before noon and nobody saw them", "rain fell on the hills all week long"
    rows = [(1, boats), (1, rain), (1, rain), (2, boats), (3, rain)]
    left = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, rain), (1, boats)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert near_duplicates.one_of_each_group(docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(1000, i) for i in range(1001, 1200)]
    got = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 100 for i in range(100, 301)} | {i: 1000 for i in range(1000, 1200)}
    assert len(got) == 201 + 200
