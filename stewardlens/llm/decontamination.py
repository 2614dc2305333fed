"""Find and remove documents that contain an exact or fuzzy match of an evaluation benchmark item.

Texts are normalized to lowercase words separated by single spaces, so case, punctuation and layout do not affect edit
distance. The benchmark is indexed in blocks of bounded size, and each block takes one corpus scan with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardlens.functions.frames import union_by_name
from stewardlens.llm.batches import map_texts
from stewardlens.llm.cgk import ItemIndex
from stewardlens.llm.documents import document_key, to_keyed_rows, text_or_empty
from stewardlens.llm.words import extract_alphanumeric_words
from stewardlens.sources.scratch import materialize

EDIT_RATE = 0.15
TARGET_RECALL = 0.98
BLOCK_BYTES = 1 << 20


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize each text to lowercase alphanumeric words joined by single spaces, as bytes."""
    return (
        pc.binary_join(extract_alphanumeric_words(texts), " ")
        .cast(pa.binary())
        .to_pylist()
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[dict[bytes, set[int | None]]]:
    """Yield blocks of benchmark items as mappings from normalized text to item ids, skipping items with no words."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for block_idx in range(num_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()
        block = defaultdict(set)
        for item_id, text in zip(
            table["item_id"].to_pylist(),
            normalize_texts(table["text"].combine_chunks()),
        ):
            if text:
                block[text].add(item_id)
        if block:
            yield dict(sorted(block.items()))


def _match_items(
    text: Column, index: ItemIndex, item_ids: list[set[int | None]]
) -> Column:
    def match_batch(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for doc_idx, item_idx, distance in index.matches(normalize_texts(texts)):
            matches[doc_idx] += [(item_id, distance) for item_id in item_ids[item_idx]]
        return pa.array(
            matches,
            pa.list_(pa.struct({"item_id": pa.int64(), "edit_distance": pa.int32()})),
        )

    return map_texts(
        text, match_batch, "array<struct<item_id: long, edit_distance: int>>"
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float,
    target_recall: float,
    block_bytes: int,
) -> DataFrame:
    key = document_key().alias("key")
    match_dfs = [
        docs.select(key, F.expr("0L AS item_id"), F.expr("0 AS edit_distance")).filter(
            "false"
        )
    ]
    for block in _iter_item_blocks(benchmark, block_bytes):
        index = ItemIndex(list(block), edit_rate, target_recall)
        # Materialize each block's matches so its index can be released before the next one is built.
        match_dfs.append(
            materialize(
                docs.select(
                    key,
                    F.inline(
                        _match_items(text_or_empty(), index, list(block.values()))
                    ),
                )
            )
        )
    return union_by_name(*match_dfs)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    target_recall: float = TARGET_RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row (`doc_id`, `item_id`, `edit_distance`) for each matching pair of document and benchmark item.

    A match is a passage within `edit_rate` edits per byte of the whole item. There are no false positives, exact
    word-for-word matches are never missed, and recall at the threshold is approximately `target_recall`.
    Texts that are null, empty or have no words never match on either side. Null ids are reported as null, and
    duplicate id pairs are reported once, with their minimum distance. Other columns are ignored, texts are never
    truncated, and the result is empty if either input is empty.
    """
    matches = _find_benchmark_matches(
        docs, benchmark, edit_rate, target_recall, block_bytes
    )
    return matches.groupBy("key.doc_id", "item_id").agg(
        F.min("edit_distance").alias("edit_distance")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the rows with no `find_contamination` match, unchanged. Each row is evaluated on its own text only."""
    matches = _find_benchmark_matches(
        docs, benchmark, edit_rate, target_recall, BLOCK_BYTES
    )
    return (
        to_keyed_rows(docs)
        .join(matches.select("key"), "key", "left_anti")
        .select("row.*")
    )
