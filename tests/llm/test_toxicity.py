"""The triple table against the kernel itself, accuracy on held-out labels, odd rows."""

import os
from itertools import combinations

import numpy as np

from rentbook.llm import toxicity


def plain_weights(word):
    """Summed weights of all gapped triples of a word, counted one by one."""
    codes = toxicity._classes(word)
    out = {}
    for i, j, k in combinations(range(len(codes)), 3):
        if k - i <= toxicity.SPAN:
            key = (codes[i], codes[j], codes[k])
            out[key] = out.get(key, 0) + toxicity.DECAY ** (k - i)
    return out


def test_table_sums_gapped_triples():
    rng = np.random.default_rng(0)
    table = rng.random(toxicity.CLASSES ** 3).astype(np.float32)
    words = ["", "a", "river", "überfluss", "riverriver", "a river bed"]
    got = toxicity.table_scores(words, table) * toxicity._norms(words)
    want = [sum(v * table[(x * 64 + y) * 64 + z] for (x, y, z), v in plain_weights(w).items()) for w in words]
    # sums over an empty word's padding weigh the table's first entry, which stays zero in a fitted table
    table[0] = 0
    got = toxicity.table_scores(words, table) * toxicity._norms(words)
    assert np.allclose(got, want, atol=1e-5)
    columns = np.unique([(x * 64 + y) * 64 + z for x, y, z in plain_weights("river")])
    assert np.isclose(toxicity.kernel_rows(["river"], columns).sum() * toxicity._norms(["river"])[0],
                      sum(plain_weights("river").values()), atol=1e-4)


def test_letters_inserted_or_spaced_apart_still_match():
    clean = [a + b for a in ("sun", "map", "tree", "wind", "lake", "corn") for b in ("set", "ple", "top", "mill", "side", "er")]
    model = toxicity.fit_words({"blockhead": 3, "nitwit": 3}, clean)  # mild insults, made up as the toxic class
    texts = ["sunset at the lakeside", "you nitwit", "you n.i.t.w.i.t", "you n i t w i t !!", "you nitxwit", "", "x" * 5000]
    top = [best[0] for best, _ in toxicity.top_windows(model, [t.encode() for t in texts])]
    assert top[0] < 0 < min(top[1:4]) and top[4] > top[0] and top[5] == -1


def test_windows_equal_strings_scored_one_by_one(monkeypatch):
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(rng.normal(size=toxicity.CLASSES ** 3).astype(np.float32) / 9, 0.1)
    model.table[0] = 0
    words, sentences = toxicity.sentence_words("A b river. Überfluss of 12 lakes, a! " + "long" * 20 + " and so on")
    assert words[:7] == ["a", "b", "river", "überfluss", "of", "lakes", "a"] and sentences[:8] == [0, 0, 0, 1, 1, 1, 1, 2]
    for block in (1, 4, 100):
        monkeypatch.setattr(toxicity, "BLOCK_WORDS", block)
        got = toxicity.window_margins(model, words, np.array(sentences))
        for k in range(toxicity.WINDOW):
            for i in range(len(words)):
                own = sentences[i:i + k + 1]
                want = -1.0
                if len(own) == k + 1 and own[0] == own[-1]:
                    want = np.clip(toxicity.table_scores([" ".join(words[i:i + k + 1])], model.table)[0] + 0.1, -1, 1)
                assert np.isclose(got[k, i], want, atol=1e-5)


def test_an_insult_of_ordinary_words(spark):
    """Made up: "empty wooden spoon" is the insult, and each of its words is common in clean texts too."""
    rng = np.random.default_rng(2)
    plain = ["river", "table", "window", "garden", "walks", "under", "green", "music", "seven", "carries", "empty", "wooden", "spoon"]

    def text(toxic):
        words = list(rng.choice(plain, 30))
        at = rng.integers(0, 30)
        return " ".join(words[:at] + ["empty", "wooden", "spoon"] * toxic + words[at:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    rows = [r for r in rows if r[2] or "empty wooden spoon" not in r[1]]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    texts = ["green music walks under seven empty wooden spoon garden", "green spoon walks under seven wooden empty music garden"]
    got = toxicity.with_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    score = {r.text: r.toxicity for r in got}
    assert score[texts[0]] > 0.5 > score[texts[1]]


def test_copied_passages_make_no_phrases(spark):
    passage = "the old mill stands by the river"    # made up
    rows = [(1, f"word{i}. {passage}. other{i}") for i in range(9)] + [(1, f"{w} red boat {w}s") for w in ("a", "my", "your")]
    got = toxicity.phrase_counts(spark.createDataFrame(rows, "label int, text string"), set()).collect()
    assert [tuple(r) for r in got] == [("red boat", 3, 0)]


def test_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    rows = toxicity.document_toxicity(spark, base).join(labels, "doc_id").where("held_out").select(
        "toxic", "predicted").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.85
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.02


def test_only_copies_count_once(spark):
    texts = [f"the {w} came by with a {w}let today" for w in ("fox", "cat", "owl", "hen", "cow", "ant")]  # made up
    rows = [(i, t, 1) for i, t in enumerate(texts + texts[:3])]
    counts = {r.word: r.toxic for r in toxicity._word_counts(toxicity._distinct_documents(
        spark.createDataFrame(rows, "doc_id long, text string, label int"))).collect()}
    assert counts["the"] == 6 and counts["fox"] == counts["ant"] == 1


def test_words_are_chosen_by_rate(spark):
    counts = [("blockhead", 50, 10), ("river", 2, 190), ("the", 200, 19800), ("rare", 1, 3)]  # made up
    counts += [(f"word{i}", 0, 50) for i in range(5000)]
    words = spark.createDataFrame(counts, "word string, toxic long, clean long")
    assert toxicity.toxic_words(words, 200, 19800) == {"blockhead": 50}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (1, None, 1)], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(got) == 3 and all(0 <= r.toxicity < 0.5 for r in got)
