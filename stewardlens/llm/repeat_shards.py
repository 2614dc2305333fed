"""Partition a corpus into small text shards so that identical passages are co-located.

A *window* is any `width` consecutive bytes of a document. Its *anchor* is its minimizer: the minimum hash of its
half-width substrings. Identical windows have the same anchor, and adjacent windows usually do. Only anchors are
counted across the corpus; windows whose anchor occurs in a single document cannot be duplicates and are filtered out.
The rest are sharded by their anchor's *home page*, a page of one document that contains the anchor. All copies of a
passage map to the same page, so the passage is shuffled as one *segment* rather than as individual windows. Hash
collisions only produce extra segments.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.llm.batches import flat, to_list_array, run_offsets
from stewardlens.llm.suffix_array import window_hashes
from stewardlens.llm.words import HASH_MULTIPLIER

# A task loads one block of documents, or the anchors of BLOCKS_PER_BUCKET blocks, at a time.
BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 3
WINDOWS_PER_PAGE = 4096
# Only highly repetitive text maps this many consecutive windows to the same page.
MAX_SEGMENT_WINDOWS = 2 * WINDOWS_PER_PAGE
# A shard is salted by document when its anchors occur in more than this many documents.
SHARD_DOCUMENTS = 256

_ANCHOR_DDL = (
    "bucket long, block long, checks array<int>, homes array<int>, holders array<int>"
)
_SEGMENT_DDL = "shard long, sliced boolean, block long, row long, doc_id long, start long, bytes binary"
_SEGMENT_SCHEMA = pa.schema(
    {"shard": pa.int64(), "sliced": pa.bool_()}
    | dict.fromkeys(("block", "row", "doc_id", "start"), pa.int64())
    | {"bytes": pa.binary()}
)
_INT_MAX = 2**31 - 1


def _build_anchor_lists(
    buckets: np.ndarray, blocks: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Collect the values into lists, one row per (bucket, block). One key must be constant and the other sorted."""
    offsets = run_offsets(buckets + blocks)
    columns = {
        name: to_list_array(offsets, column.astype(np.int32))
        for name, column in values.items()
    }
    return pa.table(
        {"bucket": buckets[offsets[:-1]], "block": blocks[offsets[:-1]], **columns}
    )


def _repeat_per_anchor(anchors: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        anchors[column].to_numpy(), pc.list_value_length(anchors["checks"]).to_numpy()
    )


def _find_shared_anchors(anchors: pa.Table) -> pa.Table:
    """Aggregate one bucket's anchors and return, per block, those that occur in multiple documents."""
    checksums = flat(anchors["checks"])
    order = np.argsort(checksums)
    runs = run_offsets(checksums[order])
    anchor_ids = np.empty(len(checksums), np.int32)
    anchor_ids[order] = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    home_pages = np.minimum.reduceat(flat(anchors["homes"])[order], runs[:-1])
    doc_counts = np.add.reduceat(
        flat(anchors["holders"])[order], runs[:-1], dtype=np.int64
    ).clip(max=_INT_MAX)
    is_shared = doc_counts[anchor_ids] > 1
    buckets, blocks = (
        _repeat_per_anchor(anchors, column)[is_shared] for column in ("bucket", "block")
    )
    anchor_ids = anchor_ids[is_shared]
    return _build_anchor_lists(
        buckets,
        blocks,
        checks=checksums[is_shared],
        homes=home_pages[anchor_ids],
        holders=doc_counts[anchor_ids],
    )


@dataclass(frozen=True)
class _Sharder:
    width: int
    buckets: int
    shard_documents: int

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's anchor keys (bit-packed bucket and checksum) and the offsets of their window runs."""
        if len(text) < self.width:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        covered = max(8, self.width // 2 - 1)
        min_hashes = window_hashes(text, covered)
        shift = 1
        while covered < self.width:
            shift = min(shift, self.width - covered)
            min_hashes = np.minimum(min_hashes[shift:], min_hashes[:-shift])
            covered, shift = covered + shift, 2 * shift
        runs = run_offsets(min_hashes)
        mixed = (min_hashes[runs[:-1]] * HASH_MULTIPLIER >> 1).astype(np.int64)
        return (mixed >> 31) % self.buckets << 31 | mixed & _INT_MAX, runs

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Return each distinct anchor in a block with its minimum page id and document count in that block."""
        doc_anchors = [self.anchors(text) for text in docs["bytes"].to_pylist()]
        keys = np.concatenate([keys for keys, _ in doc_anchors])
        row_hashes = np.repeat(
            docs["row"].to_numpy(), [len(keys) for keys, _ in doc_anchors]
        )
        page_ids = (row_hashes >> 33) + np.concatenate(
            [runs[:-1] // WINDOWS_PER_PAGE for _, runs in doc_anchors]
        )
        order = np.argsort(keys, kind="stable")
        keys, row_hashes, page_ids = keys[order], row_hashes[order], page_ids[order]
        group_starts = run_offsets(keys)[:-1]
        is_new_doc = row_hashes != np.roll(row_hashes, 1)
        is_new_doc[group_starts] = True
        return _build_anchor_lists(
            keys[group_starts] >> 31,
            np.full(len(group_starts), docs["block"][0].as_py()),
            checks=keys[group_starts] & _INT_MAX,
            homes=np.minimum.reduceat(page_ids, group_starts),
            holders=np.add.reduceat(is_new_doc, group_starts, dtype=np.int32),
        )

    def cut_stretches(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a block's segments: runs of windows whose anchors are shared and have the same home page."""
        if not len(shared_anchors):
            return _SEGMENT_SCHEMA.empty_table()
        keys = _repeat_per_anchor(shared_anchors, "bucket") << 31 | flat(
            shared_anchors["checks"]
        )
        order = np.argsort(keys)
        keys = keys[order]
        # A routing key packs the home page with the shard's number of salt bits, stored in the lowest five bits.
        salt_bits = (
            np.ceil(np.log2(flat(shared_anchors["holders"]) / self.shard_documents))
            .clip(0, 26)
            .astype(np.int64)
        )
        routing_keys = (
            (flat(shared_anchors["homes"]).astype(np.int64) & _INT_MAX) << 5 | salt_bits
        )[order]
        segments = []
        for block, row_hash, doc_id, text in zip(
            *(docs[name].to_pylist() for name in ("block", "row", "doc_id", "bytes"))
        ):
            anchors, runs = self.anchors(text)
            indices = np.searchsorted(keys, anchors).clip(max=len(keys) - 1)
            doc_routing_keys = np.where(
                keys[indices] == anchors, routing_keys[indices], -1
            )
            routing_runs = run_offsets(doc_routing_keys)
            bounds = runs[routing_runs].tolist()
            for routing_key, run_start, run_end in zip(
                doc_routing_keys[routing_runs[:-1]].tolist(), bounds, bounds[1:]
            ):
                if routing_key < 0:
                    continue
                num_salts = 1 << routing_key % 32
                for start in range(run_start, run_end, MAX_SEGMENT_WINDOWS):
                    segment = text[
                        start : min(start + MAX_SEGMENT_WINDOWS, run_end)
                        + self.width
                        - 1
                    ]
                    segments.append(
                        (
                            routing_key << 26 | row_hash % num_salts,
                            num_salts > 1,
                            block,
                            row_hash,
                            doc_id,
                            start,
                            segment,
                        )
                    )
        return pa.table(list(zip(*segments)), schema=_SEGMENT_SCHEMA)


def shard_corpus(
    texts: DataFrame,
    width: int,
    shard_documents: int = SHARD_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents assigned to blocks, and their segments partitioned and sorted by `shard`.

    Both have `block`, `row` (a hash of id and text), `doc_id` and `bytes`. Segments also have `start`, their offset in
    the document, and `sliced`, which marks salted shards, where identical windows may be spread over several shards.
    Steps that group the documents by block reuse one exchange, so the corpus is shuffled only once.
    """
    if width < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    num_blocks = (
        texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    ) // block_bytes + 1
    sharder = _Sharder(width, num_blocks // BLOCKS_PER_BUCKET + 1, shard_documents)
    docs = texts.selectExpr(
        "xxhash64(doc_id, text) AS row", "doc_id", "CAST(text AS binary) AS bytes"
    )
    docs = docs.select(F.pmod(F.xxhash64("row"), F.lit(num_blocks)).alias("block"), "*")
    anchors = docs.groupBy("block").applyInArrow(
        lambda block: sharder.count_anchors(block), _ANCHOR_DDL
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _find_shared_anchors, _ANCHOR_DDL
    )
    by_block = docs.groupBy("block").cogroup(shared_anchors.groupBy("block"))
    segments = by_block.applyInArrow(
        lambda block, block_anchors: sharder.cut_stretches(block, block_anchors),
        _SEGMENT_DDL,
    )
    return docs, segments.repartition(sharder.buckets, "shard").sortWithinPartitions(
        "shard"
    )
