"""Phrases whose words meet more often than chance, mined by counting pairs.

Frequent words get numbers by falling frequency, and texts become lists of numbers.
Pairs of neighbouring numbers are counted tile by tile: a tile is a square of the table
of all pairs. Full tiles are counted by direct address, thin ones by sorting. Frequent
pairs get numbers themselves, and the texts become lists of pair numbers. Two neighbours
in such a list overlap and stand for a phrase one word longer, so the same count finds
phrases of any length.

A dictionary of numbers goes to the tasks in parts of bounded size, one pass for each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentbook.llm.texts import documents, saved, text_slices
from rentbook.operators.joins import broadcast_checked

#: Occurrences that a phrase must have.
MIN_COUNT = 100
#: Words of the longest phrases.
LONGEST = 5
#: Phrases returned per language.
TOP = 2000
#: Languages up to which their word totals are broadcast.
MOST_LANGS = 100_000
#: Label of texts without a language.
NO_LANG = "und"
#: Numbers on each side of a tile, as a power of two.
TILE_BITS = 10
#: Pairs that a tile must hold to be counted by direct address.
FULL_TILE = 1 << 17
#: Pairs that a task gathers before it counts them.
GATHERED = 1 << 22
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 20
#: Dictionary entries that a task holds at a time.
PART = 1 << 21

#: Marks the end of a piece, which no phrase crosses, between words.
BREAK = b"\n"
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


def words(text: bytes) -> list[bytes]:
    """Words of a text with A-Z lower-cased, and ``BREAK`` between its pieces."""
    return [w for w in text.lower().translate(PIECE_ENDS).replace(BREAK, b" \n ").split(b" ") if w]


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and its occurrences ``n``."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def flushed():
            for lang, counts in found.items():
                counts.pop(BREAK, None)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(counts), "word": [w.decode() for w in counts],
                                                  "n": list(counts.values())}, schema)
            found.clear()
        for batch in batches:
            langs = iter(batch.column(0).to_pylist())
            for run in text_slices(batch.column(1)):
                for text in run:
                    found.setdefault(next(langs), Counter()).update(words(text))
                if sum(map(len, found.values())) > COUNTED_WORDS:
                    yield from flushed()
        yield from flushed()

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered(frequent: DataFrame) -> DataFrame:
    """``frequent`` with ``id``, its row number by falling ``n``."""
    ordered = saved(frequent.orderBy(F.desc("n")))
    place = ordered.select("*", F.spark_partition_id().alias("part"),
                           F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at"))
    sizes = dict(place.groupBy("part").count().collect())
    before, start = [], 0
    for part in range(max(sizes, default=0) + 1):
        before.append(start)
        start += sizes.get(part, 0)
    offset = F.element_at(F.lit(before).cast("array<bigint>"), F.col("part") + 1)
    return saved(place.withColumn("id", (offset + F.col("at")).cast("int")).drop("part", "at"))


def _in_parts(rows: DataFrame, known: DataFrame, load: Callable, look_up: Callable) -> DataFrame:
    """The numbers ``ids`` that ``look_up(row, dictionary)`` finds in ``known`` for every row,
    one part of the dictionary after the other. Every pass adds what it knows."""
    total = known.count()
    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    rows = rows.withColumn("ids", F.lit(None).cast("array<int>"))
    for start in range(0, total, PART):
        part = known.where(F.col("id").between(start, start + PART - 1)).toArrow()
        shared = rows.sparkSession.sparkContext.broadcast(load(part))
        last = start + PART >= total

        def fill(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for *values, before in zip(*batch.columns):
                    ids = look_up(values, shared.value)
                    if before.is_valid:
                        ids = np.maximum(ids, before.values.to_numpy())
                    found.append(_useful(ids) if last else ids)
                ends = np.cumsum([0] + [len(ids) for ids in found]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*found, np.zeros(0, np.int32)]), pa.int32()))
                yield (pa.RecordBatch.from_arrays([lists], ["ids"]) if last else
                       pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], batch.schema.names))
        rows = saved(rows.mapInArrow(fill, "ids array<int>" if last else f"{given}, ids array<int>"))
    return rows.select("ids")


def _useful(ids: np.ndarray) -> np.ndarray:
    """Drops numbers without a neighbour, and all but one -1 between the others."""
    known = np.concatenate([[False], ids >= 0, [False]])
    paired = known[1:-1] & (known[:-2] | known[2:])
    return ids[paired | np.concatenate([[False], paired[:-1]])] if len(ids) else ids


def word_ids(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """The number of every word of every text, -1 for rare words and ends of pieces and texts."""
    def load(part: pa.Table) -> dict[str, dict[bytes, int]]:
        found: dict[str, dict[bytes, int]] = {}
        for lang, word, n in zip(*[part[c].to_pylist() for c in ("lang", "word", "id")]):
            found.setdefault(lang, {})[word.encode()] = n
        return found

    def look_up(row: list[pa.Scalar], known: dict) -> np.ndarray:
        here = known.get(row[0].as_py(), {})
        return np.array([here.get(w, -1) for w in words((row[1].as_py() or "").encode()) + [BREAK]], np.int32)

    return _in_parts(docs.select("lang", "text"), frequent, load, look_up)


def pair_ids(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """The number of every pair of neighbours in ``ids``, -1 for rare ones."""
    def load(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = part["first"].to_numpy().astype(np.int64) << 32 | part["second"].to_numpy()
        order = np.argsort(keys)
        return keys[order], part["id"].to_numpy()[order]

    def look_up(row: list[pa.Scalar], known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        ids, (keys, numbers) = row[0].values.to_numpy().astype(np.int64), known
        pairs = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        return np.where((keys[at] == pairs) & (ids[:-1] >= 0), numbers[at], -1).astype(np.int32)

    return _in_parts(texts.select(F.col("ids").alias("shorter")), frequent, load, look_up)


def count_tiles(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as ``first << 32 | second``, and how often each occurs."""
    side, inside = 1 << TILE_BITS, (1 << TILE_BITS) - 1
    tile = (first >> TILE_BITS) << 32 | second >> TILE_BITS
    tiles, sizes = np.unique(tile, return_counts=True)
    keys, counts, thin = [], [], np.ones(len(tile), bool)
    for full in tiles[sizes >= FULL_TILE]:
        here = tile == full
        thin &= ~here
        cells = np.bincount((first[here] & inside) << TILE_BITS | second[here] & inside, minlength=side * side)
        used = np.flatnonzero(cells)
        keys.append(((full >> 32 << TILE_BITS) + (used >> TILE_BITS)) << 32
                    | ((full & 0xFFFFFFFF) << TILE_BITS) + (used & inside))
        counts.append(cells[used])
    rest = np.unique(first[thin] << 32 | second[thin], return_counts=True)
    return np.concatenate([*keys, rest[0]]), np.concatenate([*counts, rest[1]])


def pair_counts(texts: DataFrame) -> DataFrame:
    """``first``, ``second`` and the occurrences ``n`` of every pair of neighbours in ``ids``."""
    schema = pa.schema([("first", pa.int32()), ("second", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def flushed():
            ids = np.concatenate(gathered).astype(np.int64)
            both = (ids[:-1] >= 0) & (ids[1:] >= 0)
            pairs, n = count_tiles(ids[:-1][both], ids[1:][both])
            return pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype(np.int32)),
                                               pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], schema=schema)
        for batch in batches:
            gathered.append(batch.column(0).flatten().to_numpy())   # every text ends with -1
            size += len(gathered[-1])
            if size > GATHERED:
                yield flushed()
                gathered, size = [], 0
        if gathered:
            yield flushed()

    return texts.select("ids").mapInArrow(count, "first int, second int, n long").groupBy("first", "second").agg(
        F.sum("n").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """Every phrase of 2 to ``longest`` words that occurs at least ``min_count`` times within
    pieces of one language's texts: ``lang``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its parts, the language's words ``n`` and ``score``, which is
    ``1000 * a * n / (l * r)`` rounded down.

    Of all cuts into two parts the one with the lowest score counts, then the one after
    fewer words. A phrase that occurs only inside one longer phrase is left out. Texts are
    cut into pieces at ``.,;:!?`` and ends of lines. A null text is empty, and a null
    language is ``und``. Repeated rows count each."""
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), "text")
    counts = saved(word_counts(docs))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("words"))
    frequent = numbered(counts.where(F.col("n") >= min_count))
    texts = word_ids(docs, frequent)
    # counts of the first 1, 2, ... words and of the last 1, 2, ... words of every phrase
    shorter = frequent.select("id", "lang", F.array("word").alias("phrase"), "n", F.array("n").alias("heads"),
                              F.array("n").alias("tails"))
    found = []
    for size in range(2, longest + 1):
        pairs = numbered(pair_counts(texts).where(F.col("n") >= min_count))
        if pairs.isEmpty():
            break
        head = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"), "heads",
                              F.col("n").alias("head_n"))
        tail = shorter.select(F.col("id").alias("second"), F.slice("phrase", -1, 1).alias("end"), "tails",
                              F.col("n").alias("tail_n"))
        longer = saved(pairs.join(head, "first").join(tail, "second").select(
            "id", "first", "second", "lang", F.concat("start", "end").alias("phrase"), "n",
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"),
            "head_n", "tail_n"))
        covered = longer.where("n = head_n").selectExpr("first as id").union(
            longer.where("n = tail_n").selectExpr("second as id"))
        found.append(shorter.join(covered, "id", "left_anti"))
        shorter = longer.select(shorter.columns)
        if size < longest:
            texts = pair_ids(texts, pairs)
    phrases = reduce(DataFrame.union, [*found, shorter]).where(F.size("phrase") > 1)
    cut = F.expr("""array_min(transform(sequence(1, size(phrase) - 1), k -> struct(
        (cast(1000 * n as decimal(19,0)) * cast(words as decimal(19,0)))
            div (cast(heads[k - 1] as decimal(19,0)) * cast(tails[size(phrase) - k - 1] as decimal(19,0))) as score,
        k, heads[k - 1] as l, tails[size(phrase) - k - 1] as r)))""")
    return (phrases.join(broadcast_checked(totals, MOST_LANGS), "lang").withColumn("cut", cut)
            .select("lang", F.array_join("phrase", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r",
                    F.col("words").alias("n"), "cut.score"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of every language."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = collocations(documents(spark, base_dir, "lang", "text")).withColumn("rank", F.row_number().over(order).cast("long"))
    return found.where(F.col("rank") <= TOP).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
