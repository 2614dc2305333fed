import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stewardlens.llm import packing, plans
from stewardlens.llm.tokenizing import BatchTokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    read_parquet_rows,
    table,
)


def read_tokenizer_definition(name: str = packing.DEFAULT_TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_chunks(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -2048))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def get_sequence_lengths(packed_rows) -> list[int]:
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_full_text_encoding(name):
    parts = [
        "the",
        "École",
        "ßü",
        "it",
        "'s",
        "'",
        ".",
        ",",
        "...",
        "12",
        "東京",
        "😀",
        "à",
    ]
    parts += ["<|endoftext|>", "\x00", "\x1f"]
    parts += [" ", " ", " ", " ", "\n", "\t", " ", "\u0085", " ", " ", " ", "　"]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    actual = BatchTokenizer(read_tokenizer_definition(name)).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_best_two_fit_swaps_smallest_item_for_tighter_pair():
    # Greedy packing alone needs three bins: 5 + 4, 4 + 3 + 2, and 2.
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in items] for items in packing.best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@pytest.mark.parametrize("seed", range(10))
def test_bins_contain_every_item_once_within_capacity(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + 2 * seed, 50) for _ in range(300)]
    bins = list(packing.best_two_fit(lengths, 100))
    assert sorted(item for items in bins for item in items) == list(range(300))
    assert max(sum(lengths[item] for item in items) for items in bins) <= 100


def test_oversized_item_raises():
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(packing.best_two_fit([3, 11], 10))


def test_corpus_packing_is_near_optimal(spark, company):
    packed_rows = plans.packing_layout(spark, company).collect()
    expected = expected_chunks(
        read_parquet_rows(company, "documents", "doc_id", "text")
    )
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) // 2048 + 2


def test_edge_case_rows_round_trip_through_packing(odd_documents):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(odd_documents), pool_pieces=5
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    unpacked = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    assert Counter(unpacked) == Counter(expected_chunks(EDGE_CASE_ROWS))
    assert max(get_sequence_lengths(packed_rows)) <= 2048


def test_packing_handles_duplicate_rows(spark):
    packed_rows = packing.pack_pieces(
        with_conflicting_columns(table(spark, [(5,)] * 400, "length long")),
        20,
        pool_pieces=100,
    ).collect()
    lengths = get_sequence_lengths(packed_rows)
    assert sum(lengths) == 2000 and max(lengths) == 20 and len(lengths) <= 104


def test_empty_input_returns_no_sequences(no_documents):
    assert packing.pack_pieces(packing.tokenize_and_split(no_documents)).isEmpty()
