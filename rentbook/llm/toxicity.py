"""Toxicity scores from a string-kernel support vector machine on windows of words.

The kernel of two strings counts the letter triples they share, in order but with gaps,
each weighted down by its length, so an insult still matches with letters inserted,
left out or spaced apart. Landmark strings span an approximate feature space (Nyström)
in which a linear machine is trained. As the kernel is a sum over gapped triples, the
trained machine equals one table with a weight per triple: a string is scored with table
look-ups, and new documents need no kernel evaluation.

Strings are windows of one to three words of a sentence, so an insult may consist of
words that are harmless alone. Documents carry the labels, not windows. A window counts
as toxic for training when it is far more frequent in toxic documents than in clean
ones, and more than chance allows for the number compared. Words of clean documents are
the other class, among them, in later fits, the windows of clean documents that the
machine before found most toxic. The two most toxic windows of a document that don't
overlap give its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentbook.llm.labelled import held_out, training_documents
from rentbook.llm.near_duplicates import with_fingerprint
from rentbook.llm.texts import documents, saved, text_slices
from rentbook.operators.joins import broadcast_checked
from rentbook.sources.tables import read_table

#: Most labelled documents, and words of either class, that a model is fitted to.
TRAINING_DOCUMENTS = 20_000
TRAINING_WORDS = 6_000
LANDMARKS = 800
#: Most phrases of toxic documents that are sent to every task.
COMPARED_PHRASES = 500_000
THRESHOLD = 0.7
#: Cost of an error of the word machine against the size of its weights.
COST = 1000.0
#: Letters that a triple may span, and the weight of each.
SPAN = 5
DECAY = 0.5
#: Longest word that is scored in one piece; longer ones are scored by their pieces.
WORD_LETTERS = 40
#: Most words in a window, and words that are scored in one vectorised step.
WINDOW = 3
BLOCK_WORDS = 50_000
#: Letter classes: 0 fills gaps between words, 1 and 2 mark a word's start and end.
CLASSES = 64
STEPS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]


#: Class of every code point; 1 and 2 stand for themselves.
LETTER_CLASS = (29 + np.arange(0x110000) % 35).astype(np.int32)
LETTER_CLASS[97:123] = np.arange(3, 29)
LETTER_CLASS[[1, 2]] = 1, 2


def _classes(window: str) -> np.ndarray:
    """Letter classes of words that are parted by single spaces, each between its marks."""
    marked = "\1" + window.replace(" ", "\2\1") + "\2"
    return LETTER_CLASS[np.frombuffer(marked.encode("utf-32-le"), np.uint32)]


def _triples(words: list[str]):
    """For every step width the triple at each position, its weight, and word starts."""
    codes: list[int] = []
    starts = []
    for w in words:
        starts.append(len(codes))
        codes += _classes(w).tolist() + [0] * SPAN
    c = np.array(codes + [0] * SPAN, np.int64)
    n = len(codes)
    for a, b in STEPS:
        x, y, z = c[:n], c[a:n + a], c[b:n + b]
        triple = (x * CLASSES + y) * CLASSES + z
        yield np.where((y > 0) & (z > 0) & (x > 0), triple, 0), DECAY ** b, starts


def _norm(n: np.ndarray) -> np.ndarray:
    """Length in feature space of strings of ``n`` letters and marks if no triple repeats."""
    return np.sqrt(sum(DECAY ** (2 * b) * np.maximum(0, n - b) for _, b in STEPS) + 1e-9)


def _norms(words: list[str]) -> np.ndarray:
    return _norm(np.array([len(w) + 2 + w.count(" ") for w in words]))


def table_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """Sum of the weights of a word's gapped triples, by its norm."""
    if not words:
        return np.zeros(0)
    total = sum(weight * np.add.reduceat(table[triple], starts) for triple, weight, starts in _triples(words))
    return total / _norms(words)


def kernel_rows(words: list[str], columns: np.ndarray) -> np.ndarray:
    """Normalised triple weights of words in the given ascending triple ``columns``."""
    rows = np.zeros((len(words), len(columns) + 1), np.float32)
    for triple, weight, starts in _triples(words):
        owner = np.searchsorted(starts, np.arange(len(triple)), side="right") - 1
        at = np.minimum(np.searchsorted(columns, triple), len(columns) - 1)
        at = np.where((columns[at] == triple) & (triple > 0), at, len(columns))
        np.add.at(rows, (owner, at), weight)
    return rows[:, :-1] / _norms(words)[:, None]


def _support_vector_weights(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])

    def loss(w):
        return ridge * w @ w + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2

    for _ in range(50):
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost[inside]
        step = np.linalg.solve((xi * ci[:, None]).T @ xi + ridge * np.eye(len(w)), (xi * ci[:, None]).T @ y[inside]) - w
        now, size = loss(w), 1.0
        while loss(w + size * step) > now and size > 1e-4:
            size /= 2
        w = w + size * step
        if now - loss(w) < 1e-5 * now:
            break
    return w


@dataclass
class ToxicityModel:
    #: Weight of every gapped triple, and the bias.
    table: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES ** 3, np.float32))
    bias: float = -1.0
    #: Logistic weights of the two highest window margins, and their constant.
    document: tuple[float, float, float] = (0.0, 0.0, -3.0)


def fit_words(toxic: dict[str, float], clean: list[str]) -> ToxicityModel:
    """Fits the machine to toxic words with their weights and to clean ones; the
    landmarks are the first of either."""
    weight, toxic = np.array(list(toxic.values())), list(toxic)
    if not toxic or not clean:
        return ToxicityModel()
    landmarks = toxic[:LANDMARKS // 2] + clean[:LANDMARKS // 2]
    columns = np.unique(np.concatenate([t for t, _, _ in _triples(landmarks)]))
    columns = columns[columns > 0]
    z = kernel_rows(landmarks, columns)
    values, vectors = np.linalg.eigh((z @ z.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 0) + 1e-3)
    words = toxic + clean
    x = np.concatenate([kernel_rows(words[i:i + 500], columns) @ z.T @ root for i in range(0, len(words), 500)])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    weights = _support_vector_weights(x, y, COST * np.append(weight / weight.mean(), np.ones(len(clean))))
    table = np.zeros(CLASSES ** 3, np.float32)
    table[columns] = z.T @ (root @ weights[:-1])
    return ToxicityModel(table, float(weights[-1]))


def letters(token: str) -> str:
    """The letters of a token, whatever stands between them."""
    return token if token.isalpha() else "".join(c for c in token if c.isalpha())


def text_tokens(text: str) -> list[str]:
    """Lower-case tokens; three or more single characters in a row are also one token."""
    tokens = text.lower().split()
    single = bytes([len(t) == 1 for t in tokens])
    at = single.find(b"\1\1\1")
    while at >= 0:
        end = single.find(b"\0", at)
        end = len(single) if end < 0 else end
        tokens.append("".join(tokens[at:end]))
        at = single.find(b"\1\1\1", end)
    return tokens


def sentence_words(text: str) -> tuple[list[str], list[int]]:
    """The letters of every token that has any, and the number of each one's sentence."""
    words, sentences, n = [], [], 0
    for token in text_tokens(text):
        word = letters(token)
        for k in range(0, len(word), WORD_LETTERS // 2) if len(word) > WORD_LETTERS else (0,) if word else ():
            words.append(word[k:k + WORD_LETTERS])
            sentences.append(n)
        n += token[-1] in ".!?"
    return words, sentences


def window_margins(model: ToxicityModel, words: list[str], sentences: np.ndarray) -> np.ndarray:
    """Margins of the windows of one, two and more words (rows) that start at every word
    (columns); -1 where a window would leave its sentence.

    Triple weights are added up once along all words. A window's sum is then a difference
    of two such running sums, taken for every triple length."""
    out = np.full((WINDOW, len(words)), -1.0)
    for at in range(0, len(words), BLOCK_WORDS):
        part = words[at:at + BLOCK_WORDS + WINDOW - 1]
        codes = np.append(_classes(" ".join(part)), np.zeros(SPAN, np.int32))
        starts, ends = np.flatnonzero(codes == 1), np.flatnonzero(codes == 2) + 1
        n = len(codes) - SPAN
        sums = [np.zeros(max(0, len(part) - k)) for k in range(WINDOW)]
        for a, b in STEPS:
            weights = model.table[(codes[:n] * CLASSES + codes[a:n + a]) * CLASSES + codes[b:n + b]]
            running = np.concatenate([[0.0], np.cumsum(weights, dtype=float)]) * DECAY ** b
            for k, total in enumerate(sums):
                first = starts[:len(total)]
                total += running[np.maximum(ends[k:] - b, first)] - running[first]
        for k, total in enumerate(sums):
            total, first = total[:BLOCK_WORDS], starts[:len(total)][:BLOCK_WORDS]
            margin = np.clip(total / _norm(ends[k:][:len(total)] - first) + model.bias, -1, 1)
            whole = sentences[at:at + len(total)] == sentences[at + k:at + k + len(total)]
            out[k, at:at + len(total)] = np.where(whole, margin, -1.0)
    return out


def top_windows(model: ToxicityModel, texts: list[bytes]) -> list[list[tuple[float, str]]]:
    """The two most toxic windows of every text that don't overlap, with their margins."""
    found = [sentence_words(t.decode()) for t in texts]
    ends = np.cumsum([len(words) for words, _ in found])
    words = [w for ws, _ in found for w in ws]
    # Numbered anew, so that no sentence of a text goes on in the next.
    sentences = np.array([n for _, ns in found for n in ns], np.int64) + np.repeat(
        np.cumsum([0] + [ns[-1] + 1 if ns else 0 for _, ns in found[:-1]]), [len(ws) for ws, _ in found])
    margins = window_margins(model, words, sentences)
    out = []
    for start, end in zip([0, *ends[:-1]], ends):
        own, top = margins[:, start:end], []
        for _ in range(2):
            if not own.size:
                top.append((-1.0, ""))
                continue
            k, i = np.unravel_index(own.argmax(), own.shape)
            top.append((float(own[k, i]), " ".join(words[start + i:start + i + k + 1])))
            for width in range(WINDOW):
                own[width, max(0, i - width):i + k + 1] = -1.0
        out.append(top)
    return out


def _top_margins(model: ToxicityModel):
    @F.arrow_udf("array<double>")
    def top(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([[margin for margin, _ in top] for run in text_slices(batch) for top in top_windows(model, run)],
                           pa.list_(pa.float64()))

    return top


def _most_toxic_windows(model: ToxicityModel):
    @F.arrow_udf("array<struct<margin:double,word:string>>")
    def top(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("margin", pa.float64()), ("word", pa.string())]))
        for batch in texts:
            yield pa.array([[{"margin": m, "word": w} for m, w in top] for run in text_slices(batch)
                            for top in top_windows(model, run)], kind)

    return top


def _distinct_documents(rows: DataFrame) -> DataFrame:
    """``label`` and distinct ``words`` of training documents. Of copies, which have the
    same fingerprint, the one with the smallest id stays."""

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({w[:WORD_LETTERS] for w in map(letters, text_tokens(t.decode())) if len(w) > 2})
                         for run in text_slices(texts) for t in run], pa.list_(pa.string()))

    return (with_fingerprint(rows).select("label", "simhash", "doc_id", distinct_words("text").alias("words"))
            .groupBy("label", "simhash").agg(F.min_by("words", "doc_id").alias("words")))


def _word_counts(once: DataFrame) -> DataFrame:
    """``word``, ``toxic`` and ``clean``: documents of each kind that hold it."""
    return (once.select("label", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))


def _toxic_rate(toxic: int, clean: int):
    """Rate of a word in toxic documents against the sum of its rates in both kinds, of
    which there are ``toxic`` and ``clean``: a half for a word that tells nothing."""
    rate = F.col("toxic") / toxic
    return rate / (rate + F.col("clean") / clean)


def _phrases(rows: DataFrame, insults: set[str]) -> DataFrame:
    """``label`` and ``word``, a window of two or more words, once for every pair of words
    around it: copies of a passage count once. Windows with a word of ``insults``, which
    is toxic alone, are left out."""

    @F.arrow_udf("array<string>")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for t in (t for run in text_slices(texts) for t in run):
            words, sentences = sentence_words(t.decode())
            ends, n = ["", *words, ""], len(words)
            spoilt = np.cumsum([0] + [w in insults for w in words]).tolist()
            out.append(list({f"{ends[i]}|{' '.join(words[i:i + k])}|{ends[i + k + 1]}" for k in range(2, WINDOW + 1)
                             for i in range(n - k + 1) if sentences[i] == sentences[i + k - 1] and spoilt[i] == spoilt[i + k]}))
        return pa.array(out, pa.list_(pa.string()))

    return (rows.select("label", F.explode(windows("text")).alias("around"))
            .select("label", F.xxhash64("around").alias("around"), F.split_part("around", F.lit("|"), F.lit(2)).alias("word")))


def phrase_counts(rows: DataFrame, insults: set[str]) -> DataFrame:
    """``word``, ``toxic`` and ``clean`` of windows found three times or more in toxic documents."""
    phrases = _phrases(rows, insults)
    toxic = saved(phrases.where("label = 1").distinct().groupBy("word").agg(F.count("*").alias("toxic")).where("toxic >= 3"))
    # Most windows of clean documents are in no toxic one. They fall away before anything is shuffled.
    compared = broadcast_checked(toxic.select("word"), COMPARED_PHRASES)
    clean = (phrases.where("label = 0").join(compared, "word", "left_semi").distinct()
             .groupBy("word").agg(F.count("*").alias("clean")))
    return toxic.join(clean, "word", "left").fillna(0, ["clean"])


def toxic_words(words: DataFrame, toxic: int, clean: int, strictness: float = -1.0) -> dict[str, int]:
    """Words at least nine times as frequent in toxic documents as in clean ones, beyond
    what chance allows, with the number of toxic documents that hold them. About
    exp(-``strictness``) words are chosen by chance."""
    compared = words.where(F.col("toxic") + F.col("clean") >= 3)
    share, base = F.col("toxic") / (F.col("toxic") + F.col("clean")), toxic / (toxic + clean)
    evidence = F.col("toxic") * F.log(share / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    chosen = compared.where((_toxic_rate(toxic, clean) > 0.9) & (evidence > np.log(compared.count() + 1) + strictness))
    return {r.word: r.toxic for r in chosen.orderBy(evidence.desc(), "word").limit(TRAINING_WORDS).collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fits ``labels.toxic`` of up to ``limit`` documents that are not held out. Without
    labels of both kinds every document gets the same low score."""
    rows = saved(training_documents(docs, labels, "toxic", limit))
    n, toxic_share = rows.agg(F.count("*"), F.avg("label")).first()
    if not n or not 0 < toxic_share < 1:
        return ToxicityModel()
    once = saved(_distinct_documents(rows))
    words = saved(_word_counts(once))
    kinds = once.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic = toxic_words(words, *kinds)
    toxic |= toxic_words(saved(phrase_counts(rows, set(toxic))), *kinds, strictness=3.0)
    plain = words.where(_toxic_rate(*kinds) < 0.5)
    frequent = plain.orderBy(F.desc("clean"), "word").limit(TRAINING_WORDS // 2)
    others = plain.orderBy(F.xxhash64("word"), "word").limit(TRAINING_WORDS // 2)
    clean = [r.word for r in frequent.union(others).collect()]
    model = fit_words(toxic, list(dict.fromkeys(clean)))
    for _ in range(3):  # again with the windows of clean documents that look most toxic so far
        hard = (rows.where("label = 0").select(F.inline(_most_toxic_windows(model)("text"))).where("margin > -0.5")
                .groupBy("word").agg(F.max("margin").alias("margin"))
                .orderBy(F.desc("margin"), "word").limit(TRAINING_WORDS // 2).collect())
        clean = [r.word for r in hard if toxic.keys().isdisjoint((r.word, *r.word.split(" ")))] + clean
        model = fit_words(toxic, list(dict.fromkeys(clean)))
    tops = rows.select("label", _top_margins(model)("text").alias("top")).collect()
    x = np.column_stack([np.array([r.top for r in tops]), np.ones(len(tops))])
    y = np.array([r.label for r in tops], float)
    w = np.zeros(3)
    for _ in range(30):  # logistic regression, lightly held back
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), x.T @ (y - p) - 0.05 * w)
    model.document = tuple(w.tolist())
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the whole ``text`` is toxic. A
    null or empty text holds no toxic word and scores low."""
    top = _top_margins(model)("text")
    a, b, c = map(F.lit, model.document)
    return (docs.withColumn("toxicity", top)
            .withColumn("toxicity", 1 / (1 + F.exp(-(a * F.col("toxicity")[0] + b * F.col("toxicity")[1] + c)))))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = documents(spark, base_dir, "doc_id", "text")
    scored = with_toxicity(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
