"""From raw documents to encoded training text, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and the
folder of the input tables. ``run`` writes each stage's result to the shared folder and
reads it again, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentbook.llm.encoding import encoded
from rentbook.llm.line_dedup import without_shared_lines
from rentbook.llm.mixing import mixed
from rentbook.llm.near_duplicates import one_of_each_group
from rentbook.llm.quality import good_documents
from rentbook.llm.texts import saved
from rentbook.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that many documents share from all but the first of them, so that one of
    many copies stays; documents with nothing left go, and ``n_chars`` follows the text."""
    left = without_shared_lines(docs, keep_first=True).where("trim(text) != '' or n_dropped = 0")
    if "n_chars" in docs.columns:
        left = left.selectExpr("*", "length(text) as __n_chars").drop("n_chars").withColumnRenamed("__n_chars", "n_chars")
        left = left.withColumn("n_chars", left.n_chars.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics have their target shares."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encoded(docs.select("doc_id", "text")).selectExpr("doc_id", "encoding.tokens", "size(encoding.tokens) as n_tokens")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
