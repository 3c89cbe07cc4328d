"""Quality scores: accuracy on held-out labels, and odd rows."""

import os

import numpy as np

from rentbook.llm import quality
from rentbook.llm.additive_model import fit_additive_model


def test_tables_learn_curves_and_interactions():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 4))
    y = ((np.abs(x[:, 0] - 0.5) < 0.2) ^ ((x[:, 1] > 0.5) & (x[:, 2] > 0.5))).astype(float)
    model = fit_additive_model(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9
    assert (1, 2) in model.pairs


def test_no_labels_and_one_kind_of_label():
    x = np.zeros((0, 3))
    assert fit_additive_model(x, np.zeros(0)).score(np.ones((2, 3))).tolist() == [0.5, 0.5]
    assert fit_additive_model(np.ones((50, 3)), np.ones(50)).score(np.ones((1, 3)))[0] > 0.9


def test_held_out_documents_are_told_apart(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    found = quality.document_quality(spark, base)
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    rows = found.join(labels, "doc_id").where("held_out").select("quality", "predicted").collect()
    for kind in (0, 1):
        right = [r.predicted == kind for r in rows if r.quality == kind]
        assert np.mean(right) > 0.9, (kind, np.mean(right))


def test_odd_rows_and_clashing_names(spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "fine text", 5.0), (1, "fine text", 5.0), (2, None, 6.0), (None, "", 7.0)],
                                 "doc_id long, text string, quality_score double")
    left = quality.good_documents(docs, labels)
    assert left.columns == docs.columns and left.count() == 4
    assert quality.good_documents(docs.limit(0), labels.limit(0)).count() == 0
