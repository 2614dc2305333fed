import math
from collections import Counter

import numpy as np
import pytest

from stewardlens.llm import plans, toxicity
from stewardlens.llm.block_max import BlockMaxIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    labels,
    generate_text,
    read_parquet_rows,
)

# Made-up insults used as test data.
TOXIC_WORDS = ("grumpus", "snollyg", "fopdoodle", "Mumpsimus!")


def make_toxic_text(seed: int) -> str:
    return " ".join(
        [generate_text(seed, 60), *np.random.default_rng(seed).choice(TOXIC_WORDS, 3)]
    )


CORPUS = [
    (seed, make_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 60))
    for seed in range(100, 300)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in CORPUS[:160]]


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit_toxicity(
        documents(spark, CORPUS),
        labels(spark, [*LABELS, LABELS[0], (None, 1), (299, None)]),
    )


def test_block_max_search_matches_full_scan_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 9, (20_000, 300)) * (rng.random((20_000, 300)) < 0.01)
    examples, terms = vectors.nonzero()
    index = BlockMaxIndex(
        examples, terms, vectors[examples, terms].astype(float), *vectors.shape
    )
    scanned_block_counts = []
    score_blocks = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda *args: scanned_block_counts.append(len(args[2])) or score_blocks(*args),
    )
    for _ in range(100):
        terms = rng.permutation(300)[:2]
        weights = rng.integers(1, 4, 2).astype(float)
        scores = vectors[:, terms] @ weights
        expected_indices = np.argsort(-scores, kind="stable")[:5]
        actual_indices, actual_scores = index.nearest(terms, weights, 5)
        assert (
            actual_indices.tolist() == expected_indices.tolist()
            and actual_scores.tolist() == scores[expected_indices].tolist()
        )
    assert sum(scanned_block_counts) < 0.5 * 100 * 20_000 / 64


def test_evidence_lists_nearest_neighbours_by_tf_idf_cosine(spark, model):
    vocabulary = set(model.stems.to_pylist())
    stems = {
        doc_id: [word[:8] for word in text.lower().split()] + [""]
        for doc_id, text in CORPUS
    }
    term_freqs = {
        doc_id: Counter(stem if stem in vocabulary else None for stem in doc_terms)
        for doc_id, doc_terms in stems.items()
    }
    doc_freqs = Counter(term for doc_terms in term_freqs.values() for term in doc_terms)
    vectors = {}
    for doc_id, doc_terms in term_freqs.items():
        weights = {
            term: (1 + math.log(tf)) * (1 + math.log(200 / doc_freqs[term]))
            for term, tf in doc_terms.items()
        }
        vectors[doc_id] = Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )
    assert vocabulary == {toxic_word[:8].lower() for toxic_word in TOXIC_WORDS}
    for row in toxicity.score_toxicity(documents(spark, CORPUS), model).collect():
        doc_terms = vectors[row.doc_id]
        similarities = {
            example_id: round(
                sum(doc_terms[term] * vectors[example_id][term] for term in doc_terms),
                9,
            )
            for example_id, _ in LABELS
        }
        nearest_ids = sorted(
            similarities, key=lambda example_id: -similarities[example_id]
        )[: toxicity.NEIGHBOURS]
        assert row.evidence == [
            (
                example_id,
                int(example_id % 4 == 0),
                pytest.approx(similarities[example_id]),
            )
            for example_id in nearest_ids
        ]
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)


def test_stem_length_is_learned_from_labels(spark):
    rows = [
        (seed, f"{generate_text(seed, 60)} fopd{seed} snollygoster")
        for seed in range(10, 100, 3)
    ]
    rows += [
        (seed, f"{generate_text(seed, 60)} foppish snollygum")
        for seed in range(100, 200)
    ]
    labels_df = labels(spark, [(doc_id, int(doc_id < 100)) for doc_id, _ in rows])
    assert set(
        toxicity.fit_toxicity(documents(spark, rows), labels_df).stems.to_pylist()
    ) == {"fopd", "snollygo"}


def test_stem_is_learned_despite_rare_occurrences_in_long_clean_texts(spark):
    toxic_rows = [
        (seed, f"{generate_text(seed, 60)} grumpus grumpus") for seed in range(30)
    ]
    clean_rows = [
        (seed, generate_text(seed, 10_000) + " grumpus" * (seed % 2))
        for seed in range(30, 90)
    ]
    labels_df = labels(spark, [(doc_id, int(doc_id < 30)) for doc_id in range(5, 85)])
    docs = documents(spark, toxic_rows + clean_rows)
    assert to_multiset(
        toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels_df)),
        "doc_id",
        "text",
    ) == Counter(clean_rows)


def test_held_out_documents_get_accurate_calibrated_scores(spark, large_company):
    true_labels = dict(read_parquet_rows(large_company, "labels", "doc_id", "toxic"))
    scored = plans.toxicity_scores(spark, large_company).filter("held_out").collect()
    scored = [row for row in scored if row.doc_id in true_labels]
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in scored
    )
    assert confusion_matrix[1, 1] > 0.92 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert np.mean(
        [row.score - true_labels[row.doc_id] for row in scored]
    ) == pytest.approx(0, abs=0.02)


def test_each_row_is_scored_on_its_full_text(spark, model):
    toxic_rows = [
        (1, make_toxic_text(1)),
        (None, make_toxic_text(2)),
        (20, f"{generate_text(3, 30_000)} {make_toxic_text(4)} {make_toxic_text(5)}"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + toxic_rows)
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)
    assert to_multiset(toxicity.score_toxicity(docs, model), "doc_id") == to_multiset(
        docs, "doc_id"
    )


def test_model_without_toxic_examples_flags_no_documents(
    spark, odd_documents, no_documents
):
    empty_model = toxicity.fit_toxicity(no_documents, labels(spark, []))
    assert to_multiset(
        toxicity.score_toxicity(odd_documents, empty_model), "score"
    ) == {(0.0,): len(EDGE_CASE_ROWS)}
    assert toxicity.score_toxicity(no_documents, empty_model).isEmpty()
    clean_only_model = toxicity.fit_toxicity(
        odd_documents, labels(spark, [(3, 0), (8, 0), (10, 0)])
    )
    assert toxicity.drop_toxic(odd_documents, clean_only_model).count() == len(
        EDGE_CASE_ROWS
    )
