"""Small helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentbook.session import checkpoint_dir
from rentbook.sources.tables import read_table

#: Bytes of text that one vectorised step works on, so that its arrays stay small.
SLICE_BYTES = 2 << 20


def documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, cut to ``columns``."""
    return read_table(spark, base_dir, "documents").select(*columns)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 bytes of a text column (null: empty) in runs of about ``limit`` bytes.
    One text is never cut, however long it is."""
    run: list[bytes] = []
    size = 0
    for text in texts.cast(pa.binary()):
        data = text.as_py() or b""
        run.append(data)
        size += len(data)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there, so
    that later steps neither repeat its work nor lose it with an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
