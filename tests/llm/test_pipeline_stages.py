"""The stages hand on whole documents and end in tokens."""

import corpus_pipeline
from rentbook.sources.tables import read_table


def test_stages_keep_the_documents_columns(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).persist()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).where("n_tokens = size(tokens)").count() == before


def test_one_of_many_copies_survives(spark, tmp_path):
    text = "The boats came back before noon.\nNobody had expected them so early."  # made up for the test
    rows = [(i, text, len(text)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert [tuple(r) for r in docs.collect()] == [rows[0]]
