import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from stewardlens.llm import plans, repeats
from stewardlens.llm.documents import select_texts
from stewardlens.llm.repeat_shards import shard_corpus
from stewardlens.llm.suffix_array import find_maximal_repeats
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_parquet_rows,
    with_changed_words,
)


def expected_removals(rows, width: int = 50) -> Counter:
    rows, min_doc_ids, removals = (
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
        {},
        Counter(),
    )
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_doc_ids.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if doc_id is not None and min_doc_ids[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"x" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        removals[
            doc_id,
            len(data),
            tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
            retained_bytes,
        ] += 1
    return removals


def collect_removals(cleaned_df) -> Counter:
    return Counter(
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in cleaned_df.collect()
    )


def make_repetitive_rows() -> list[tuple[int, str]]:
    """Build rows with random IDs: a passage shared by about half the documents, near-duplicates, and periodic texts."""
    texts = [
        f"{generate_text(seed, 20)} {generate_text(-1, 40)} {generate_text(seed + 500, 20)}"
        for seed in range(2, 150)
    ]
    texts += [
        with_changed_words(generate_text(1000, 200), 3, seed) for seed in range(100)
    ]
    texts += ["ab " * count for count in (10, 17, 18, 400, 3000)] + [
        generate_text(1001, 2000)
    ] * 3
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("seed", range(5))
def test_maximal_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    parts = [bytes(rng.choices(b"ab", k=rng.randint(2, 9))) for _ in range(4)]
    data = [b"".join(rng.choices(parts, k=12)) for _ in range(5)] + [b"a" * 300]
    substring_positions = defaultdict(set)
    for doc_index, text in enumerate(data):
        for start in range(len(text)):
            for end in range(start + 8, len(text) + 1):
                substring_positions[text[start:end]].add((doc_index, start))

    def has_distinct_contexts(occurrences, offset: int) -> bool:
        contexts = (
            data[doc_index][max(0, start + offset) : start + offset + 1] or doc_index
            for doc_index, start in occurrences
        )
        return len(set(contexts)) > 1

    expected = [
        (len(text), sorted(positions))
        for text, positions in substring_positions.items()
        if has_distinct_contexts(positions, -1)
        and has_distinct_contexts(positions, len(text))
    ]
    actual = [
        (length, sorted(zip(doc_indices[lo:hi].tolist(), starts[lo:hi].tolist())))
        for doc_indices, starts, intervals in find_maximal_repeats(data, 8)
        for length, lo, hi in intervals
    ]
    assert sorted(actual) == sorted(expected)


def test_edge_case_rows_match_brute_force(odd_documents):
    assert collect_removals(repeats.remove_repeats(odd_documents)) == expected_removals(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("width", "shard_documents"), [(50, 256), (50, 4), (8, 16), (21, 1)]
)
def test_result_is_independent_of_shard_and_block_size(spark, width, shard_documents):
    cleaned_df = repeats.remove_repeats(
        documents(spark, make_repetitive_rows()),
        width,
        shard_documents,
        block_bytes=20_000,
    )
    assert collect_removals(cleaned_df) == expected_removals(
        make_repetitive_rows(), width
    )


def test_repeat_requires_min_length_within_one_document(spark):
    text = "".join(f"{i:03}" for i in range(40))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, f"<{text[:49]}>"),
        (4, f"[{text[:50]}]"),
        (5, text[30:90]),
    ]
    actual = {
        row.doc_id: row.removed
        for row in repeats.remove_repeats(documents(spark, rows)).collect()
    }
    assert actual == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: []}


def test_passage_in_every_document_does_not_skew_shards(spark):
    rows = [
        (seed, f"{generate_text(seed, 10)} {generate_text(-1, 40)}")
        for seed in range(2, 1000)
    ]
    _, segments_df = shard_corpus(
        select_texts(documents(spark, rows)), 50, shard_documents=16
    )
    assert max(to_multiset(segments_df, "shard").values()) < 64


def test_corpus_report_matches_brute_force_and_shuffles_texts_once(spark, company):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_removals(
            read_parquet_rows(company, "documents", "doc_id", "text")
        )
    )
    report_df = plans.repeated_passages(spark, company)
    assert Counter(map(tuple, report_df.collect())) == expected
    assert get_physical_plan(report_df).count("ReusedExchange") == 2


@pytest.mark.parametrize("shard_documents", [256, 2])
def test_groups_list_every_occurrence_of_a_maximal_repeat(spark, shard_documents):
    long_text = generate_text(1, 1500)
    short_text = generate_text(2, 20)
    rows = [
        (doc_id, f"{'#' * doc_id}{doc_id}{long_text}{doc_id}") for doc_id in range(1, 7)
    ]
    rows += [
        (7, f"({short_text})<{short_text}>"),
        (8, short_text),
        (8, short_text),
        (9, generate_text(3, 30) * 2),
        (None, short_text),
    ]
    groups = defaultdict(set)
    for row in repeats.repeat_groups(
        documents(spark, rows), shard_documents=shard_documents
    ).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    assert sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    ) == [
        (len(short_text.encode()), [(7, 1), (7, len(short_text.encode()) + 3), (8, 0)]),
        (len(long_text.encode()), [(doc_id, doc_id + 1) for doc_id in range(1, 7)]),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert repeats.remove_repeats(no_documents).isEmpty()


def test_corpus_of_short_texts_is_unchanged(spark):
    rows = [(1, "short"), (2, "short"), (3, None)]
    assert collect_removals(
        repeats.remove_repeats(documents(spark, rows))
    ) == expected_removals(rows)
