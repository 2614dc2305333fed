import math
import zlib
from collections import Counter

import numpy as np
import pytest

from stewardlens.llm import gru, language_model, plans
from stewardlens.llm.batches import lengths_to_offsets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_parquet_rows


def make_random_network() -> gru.Network:
    network = gru.Network(np.array([0, 1, 4, 9]), units=3)
    return network.with_parameters(
        np.random.default_rng(0).normal(0, 0.7, len(network.parameters))
    )


def reference_log_probability(network: gru.Network, token_ids) -> float:
    """Compute the log probability of one document using the standard GRU equations."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(network.units)
    prev_token_id = gru.END
    log_prob = 0.0
    for token_id in token_ids:
        input_proj = np.split(
            network.from_input @ [*network.embedding[:, prev_token_id], 1], 3
        )
        recurrent_proj = np.split(network.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + recurrent_proj[gate])))
            for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * recurrent_proj[2]
        )
        class_id = np.searchsorted(network.classes, token_id, "right") - 1
        class_start, class_end = network.classes[class_id : class_id + 2]
        log_prob += log_softmax(network.to_class @ [*state, 1])[class_id]
        log_prob += log_softmax(network.to_symbol[class_start:class_end] @ [*state, 1])[
            token_id - class_start
        ]
        prev_token_id = token_id
    return log_prob


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def reference_ngram_scores(train_rows, rows) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = []
    for doc_id, text in rows:
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens(text)
        )
        scores.append(
            (
                doc_id,
                len(tokens(text)),
                sum(token in counts for token in tokens(text)),
                base_score,
            )
        )
    return scores


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:3]), row[3]))
        for rows in (map(tuple, actual), expected)
    )
    assert actual == [(*row[:3], pytest.approx(row[3], rel=1e-10)) for row in expected]


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    batch = rng.integers(9, size=(7, 4))
    state = rng.normal(size=(3, 4))
    batch[-2:, -1] = gru.PADDING

    def compute_loss(delta: np.ndarray) -> float:
        return network.with_parameters(network.parameters + delta).backpropagate(
            batch[:-1], batch[1:], state
        )[0]

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.backpropagate(batch[:-1], batch[1:], state)[1] == pytest.approx(
        expected, abs=1e-5
    )


def test_hidden_state_persists_across_windows_and_resets_between_documents(monkeypatch):
    monkeypatch.setattr(gru, "SCORING_WINDOW_TOKENS", 10)
    network = make_random_network()
    rng = np.random.default_rng(2)
    docs = [
        [*rng.integers(1, 9, size=length), gru.END]
        for length in (0, 60, 3, 25, 25, 0, 41, 7)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), lengths_to_offsets([len(doc) for doc in docs])
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, doc) for doc in docs]
    )


@pytest.mark.parametrize("carried_words", [language_model.MAX_FREQUENT_WORDS, 40])
def test_edge_case_scores_match_reference_unigram_and_gru(
    spark, odd_documents, carried_words
):
    train_rows = EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[8:10]
    model = language_model.fit_language_model(
        documents(spark, train_rows), network_words=10, carried_words=carried_words
    )
    scored = language_model.score_documents(odd_documents, model).collect()
    assert_same_scores(
        [row[:4] for row in scored], reference_ngram_scores(train_rows, EDGE_CASE_ROWS)
    )

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    token_to_id = {
        word.encode(): 2 + rank
        for rank, word in enumerate(model.frequent["word"][:10].to_pylist())
    }
    token_to_id[None] = gru.END
    oov_total = (
        sum(count + 0.1 for token, count in counts.items() if token not in token_to_id)
        + 0.1
    )
    for doc_id, text in EDGE_CASE_ROWS[:7]:
        network_score = reference_log_probability(
            model.network, [token_to_id.get(token, 1) for token in tokens(text)]
        ) / math.log(10)
        oov_score = sum(
            math.log10((counts[token] + 0.1) / oov_total)
            for token in tokens(text)
            if token not in token_to_id
        )
        assert [row.score for row in scored if row.doc_id == doc_id] == pytest.approx(
            [network_score + oov_score], rel=1e-4
        )


def test_model_learns_word_order(spark):
    sentence = "one two three four five six seven eight"
    model = language_model.fit_language_model(
        documents(spark, enumerate([f"{sentence} " * 20] * 3000))
    )
    rows = [(1, f"{sentence} " * 5), (2, f"{' '.join(sorted(sentence.split()))} " * 5)]
    original, reordered = (
        language_model.score_documents(documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert original.base_score == pytest.approx(reordered.base_score)
    assert (
        original.score > original.base_score / 2
        and reordered.score < reordered.base_score
    )


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, company):
    rows = read_parquet_rows(company, "documents", "doc_id", "text")
    scored = plans.language_model_scores(spark, company).collect()
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 10]
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored]
    assert_same_scores(actual, reference_ngram_scores(train_rows, rows))
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens(text)) for _, text in train_rows)
    }
    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(
    odd_documents, no_documents
):
    model = language_model.fit_language_model(no_documents)
    scored = language_model.score_documents(odd_documents, model).collect()
    assert_same_scores(
        [row[:4] for row in scored], reference_ngram_scores([], EDGE_CASE_ROWS)
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    assert language_model.score_documents(no_documents, model).isEmpty()
