import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stewardlens.llm import cgk, decontamination, plans
from stewardlens.llm.edit_distance import bounded_substring_distance, substring_distance
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    documents,
    generate_text,
    read_parquet_rows,
    table,
)

ITEM = generate_text(700, 30)
OTHER_ITEM = generate_text(701, 30)


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id long, text string"))


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for pattern_byte in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_byte != pattern_byte),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(500):
        pattern, text = (
            bytes(rng.choices(b"abc", k=rng.randint(min_length, 40)))
            for min_length in (1, 0)
        )
        expected = reference_edit_distance(pattern, text)
        assert substring_distance(pattern, text) == expected
        assert min(bounded_substring_distance(pattern, text, 4), 5) == min(expected, 5)


def test_random_walk_hashes_match_scalar_reference():
    walk = cgk.RandomWalk(seed=3)
    windows = np.random.default_rng(0).integers(
        256, size=(cgk.WALK_BYTES, 50), dtype=np.uint8
    )
    for window, actual_hash in zip(windows.T, walk.hashes(windows).tolist()):
        position = expected = 0
        for step in range(cgk.WALK_STEPS):
            if position < len(window):
                expected += int(walk.addends[step, window[position]])
                position += walk.moves_on[step, window[position]]
        assert actual_hash == expected % 2**64


def test_recall_against_brute_force_meets_target(large_company):
    items = decontamination.normalize_texts(
        pa.array(
            text for (text,) in read_parquet_rows(large_company, "benchmark", "text")
        )
    )
    index = cgk.ItemIndex(
        items, decontamination.EDIT_RATE, decontamination.TARGET_RECALL
    )
    rng = np.random.default_rng(7)
    max_edits = [int(decontamination.EDIT_RATE * len(item)) for item in items]
    texts, expected = [], set()
    for text_idx in range(1000):
        item_idx = text_idx % len(items)
        texts.append(
            b" ".join(
                [
                    generate_text(text_idx, 9).encode(),
                    cgk.apply_random_edits(items[item_idx], max_edits[item_idx], rng),
                    b"end",
                ]
            )
        )
        expected.add(
            (text_idx, item_idx, substring_distance(items[item_idx], texts[-1]))
        )
    actual = set(index.matches(texts))
    assert actual <= expected
    assert (
        index.repetitions > 1
        and len(actual) / len(expected) > decontamination.TARGET_RECALL - 0.02
    )


def test_finds_all_exact_matches_in_corpus(spark, company):
    items = read_parquet_rows(company, "benchmark", "item_id", "text")
    docs = read_parquet_rows(company, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, item_id, 0)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    )
    assert (
        expected
        and to_multiset(plans.benchmark_contamination(spark, company)) == expected
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 250])
def test_finds_contamination_with_edge_case_documents_and_items(spark, block_bytes):
    items = [(1, ITEM), (1, ITEM), (2, ITEM), (None, OTHER_ITEM), (3, None), (4, "?!")]
    items += [(5, "Why not?"), (6, "京都は古い都です")]
    overlapping_rows = [
        (
            20,
            f"{generate_text(8, 30_000)}\n{ITEM.replace(' ', ',  ').replace('k', 'K')}",
        ),
        (21, ITEM[:50] + "xyz" + ITEM[50:]),
        (21, ITEM[:50] + "xyz" + ITEM[50:]),
        (22, ITEM[: len(ITEM) // 2]),
        (None, OTHER_ITEM),
        (23, "well, why not"),
        (24, "実は京都は古い都ですね"),
    ]
    matches_df = decontamination.find_contamination(
        documents(spark, EDGE_CASE_ROWS + overlapping_rows),
        benchmark(spark, items),
        block_bytes=block_bytes,
    )
    expected = [
        (20, 1, 0),
        (20, 2, 0),
        (21, 1, 3),
        (21, 2, 3),
        (None, None, 0),
        (23, 5, 0),
        (24, 6, 0),
    ]
    assert to_multiset(matches_df) == Counter(expected)


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, ITEM), (None, ITEM)])
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, [(1, ITEM)]))
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)


def test_empty_tables_match_nothing(spark, odd_documents, no_documents):
    assert decontamination.find_contamination(
        no_documents, benchmark(spark, [(1, ITEM)])
    ).isEmpty()
    assert decontamination.drop_contaminated(
        odd_documents, benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
