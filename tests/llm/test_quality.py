import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stewardlens.llm import factorization, plans, quality
from stewardlens.llm.documents import sample_labelled_docs
from stewardlens.llm.factorization import FactorizationMachine, SparseRows
from stewardlens.llm.tables import read_training_labels
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    labels,
    generate_text,
    read_parquet_rows,
)


def test_linear_time_score_matches_pairwise_sum():
    weights = np.random.default_rng(0).normal(size=(10, 4))
    row = dict(zip([1, 4, 5, 9], [0.5, -2, 1, 3]))
    pairwise_term = sum(
        weights[i, 1:] @ weights[j, 1:] * row[i] * row[j]
        for i, j in combinations(row, 2)
    )
    rows = SparseRows(
        np.array([0, 4]), np.array(list(row)), np.array(list(row.values()))
    )
    linear_term = sum(weights[feature, 0] * value for feature, value in row.items())
    assert FactorizationMachine(0.25, weights).logits(rows) == pytest.approx(
        [0.25 + linear_term + pairwise_term]
    )


def test_feature_interactions_learn_xor():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32)
    )
    xor_labels = np.array([0, 1, 1, 0])
    assert (
        (factorization.train(rows, xor_labels, 4).logits(rows) > 0) == xor_labels
    ).all()


def test_held_out_recall_and_specificity_meet_thresholds(spark, large_company):
    true_labels = dict(read_parquet_rows(large_company, "labels", "doc_id", "quality"))
    scored = plans.quality_scores(spark, large_company).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    )
    assert confusion_matrix[0, 0] > 0.9 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] > 0.98 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def test_training_labels_exclude_held_out_documents(spark, company):
    assert all(
        zlib.crc32(b"%d" % row.doc_id) % 5
        for row in read_training_labels(spark, company, "quality").collect()
    )


def test_sample_is_bounded_and_has_one_row_per_id(spark, odd_documents):
    labels_df = labels(
        spark, [(1, 0), (1, 1), (3, 0), (6, None), (9, 1), (9, 1), (None, 1), (404, 1)]
    )
    assert to_multiset(
        sample_labelled_docs(odd_documents, labels_df, 10), "doc_id", "label"
    ) == {(1, 1): 1, (3, 0): 1, (9, 1): 1}
    assert sample_labelled_docs(odd_documents, labels_df, 2).count() == 2


def test_metadata_columns_are_used_only_when_specified(spark):
    docs = documents(spark, [(doc_id, generate_text(0, 30)) for doc_id in range(40)])
    docs = docs.withColumn("site", F.when(F.col("doc_id") % 2 == 1, "trusted"))
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(30)])
    scored_with_metadata = quality.score_quality(
        docs, quality.fit_quality(docs, labels_df, ["site"]), ["site"]
    ).collect()
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scored_with_metadata)
    assert (
        len(
            to_multiset(
                quality.score_quality(docs, quality.fit_quality(docs, labels_df)),
                "score",
            )
        )
        == 1
    )


def test_all_edge_case_rows_are_scored_by_text(spark, odd_documents):
    model = quality.fit_quality(
        odd_documents, labels(spark, [(1, 1), (3, 0), (6, 0), (9, 1)])
    )
    scored = quality.score_quality(odd_documents, model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scored)
    scores = dict(scored)
    assert scores[1] == scores[2] > 0.5 > scores[3] == scores[4]


def test_scores_default_to_one_half_without_labels(spark, odd_documents, no_documents):
    model = quality.fit_quality(no_documents, labels(spark, []))
    assert to_multiset(quality.score_quality(odd_documents, model), "score") == {
        (0.5,): len(EDGE_CASE_ROWS)
    }
    assert quality.score_quality(no_documents, model).isEmpty()
