import math
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from stewardlens.llm import imatch
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    table,
    with_changed_words,
)

CORPUS = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_lexicon(documents(spark, CORPUS))


def compute_similarity_to_first(spark, lexicon, *texts: str | None) -> list[float]:
    fingerprints = (
        imatch.compute_fingerprints(documents(spark, enumerate(texts)), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    pairs_df = table(
        spark,
        [(fingerprints[0].fingerprint, row.fingerprint) for row in fingerprints],
        "one string, other string",
    )
    return [
        value
        for (value,) in pairs_df.select(
            imatch.estimate_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def test_lexicon_contains_terms_within_idf_band(lexicon):
    doc_frequencies, (min_idf, max_idf) = (
        Counter(word for _, text in CORPUS for word in set(text.split())),
        imatch.IDF_BAND,
    )
    expected = {
        word
        for word, count in doc_frequencies.items()
        if min_idf <= math.log(len(CORPUS) / count) <= max_idf
    }
    assert {row.term for row in lexicon.collect()} == expected


def test_ignores_word_order_case_and_terms_outside_idf_band(spark, lexicon):
    text = CORPUS[0][1]
    reordered = ", ".join(reversed(text.title().replace("Ss", "ß").split()))
    assert compute_similarity_to_first(
        spark, lexicon, text, reordered, f"{text} {text} unheardof ka lo"
    ) == [1, 1, 1]


@pytest.mark.parametrize("changes", [15, 75, 150])
def test_similarity_estimates_fraction_of_shared_lexicon_terms(spark, lexicon, changes):
    text = generate_text(0, 600)
    terms = {row.term for row in lexicon.collect()}
    edited_texts = [with_changed_words(text, 4 * changes, seed) for seed in range(30)]
    overlap_ratios = [
        len(terms.intersection(edited.split())) / len(terms.intersection(text.split()))
        for edited in edited_texts
    ]
    self_similarity, *estimates = compute_similarity_to_first(
        spark, lexicon, text, *edited_texts
    )
    assert self_similarity == 1 and mean(estimates) == pytest.approx(
        mean(overlap_ratios), abs=0.15
    )


def test_distinguishes_texts_without_lexicon_terms(spark, lexicon):
    assert compute_similarity_to_first(
        spark, lexicon, None, "", "?!", "unheard of"
    ) == [1, 1, 1, 0]


def test_long_text_is_not_truncated(spark, lexicon):
    filler = "unheardof " * 50_000
    assert compute_similarity_to_first(
        spark, lexicon, filler + CORPUS[0][1], filler + CORPUS[1][1]
    ) == [1, 0]


def test_edge_case_rows_are_preserved_and_fingerprinted_by_text(odd_documents, lexicon):
    actual = imatch.compute_fingerprints(
        odd_documents, lexicon, carried=["text", "terms"]
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(EDGE_CASE_ROWS)
    assert len({(row.text, row.fingerprint) for row in actual}) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )


def test_fingerprints_match_when_lexicon_is_too_large_to_broadcast(
    spark, lexicon, configure, monkeypatch
):
    docs_df = documents(spark, CORPUS)
    expected = to_multiset(imatch.compute_fingerprints(docs_df, lexicon))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 10)
    fingerprints_df = imatch.compute_fingerprints(
        docs_df, imatch.build_lexicon(docs_df)
    )
    plan = get_physical_plan(fingerprints_df)
    assert not any(node in plan for node in ("Broadcast", "Python"))
    assert to_multiset(fingerprints_df) == expected


def test_empty_input_returns_no_fingerprints(no_documents):
    assert imatch.compute_fingerprints(
        no_documents, imatch.build_lexicon(no_documents)
    ).isEmpty()
