"""Pack tokenized documents into as few training sequences as possible, splitting only those that cannot fit.

Uses the best-two-fit heuristic from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
Pieces are hash-partitioned into pools of bounded size that are packed independently. Every pool samples the full
length distribution, so partitioning costs about one partially filled sequence per pool.
"""

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.llm.batches import lengths_to_offsets
from stewardlens.llm.documents import select_texts
from stewardlens.llm.tokenizing import BatchTokenizer
from stewardlens.sources.scratch import save

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
POOL_PIECES = 8192
PIECES_PER_BATCH = 512

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize every row, append `eos_id`, and split into pieces of `capacity` tokens. Only the first may be shorter.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (token ids encoded as little-endian uint32). A null or empty
    text produces one piece containing only `eos_id`. Duplicate rows and rows with a null id are processed normally.
    Other columns are ignored, and empty input gives empty output.

    `tokenizer_file` defaults to `DEFAULT_TOKENIZER_FILE` under $TOKENIZER_DIR. It is only read on the driver.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    tokenizer_json = path.read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces = None, []
        for batch in batches:
            tokenizer = tokenizer or BatchTokenizer(tokenizer_json)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                tokenizer.encode(batch["text"]),
                strict=True,
            ):
                ids = np.append(ids, eos_id).astype("<u4")
                start = 0
                for piece_index, end in enumerate(
                    range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                ):
                    values = (
                        doc_id,
                        piece_index,
                        start,
                        end - start,
                        ids[start:end].tobytes(),
                    )
                    pieces.append(dict(zip(_PIECE_SCHEMA.names, values)))
                    start = end
                if len(pieces) >= PIECES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pieces, _PIECE_SCHEMA)
                    pieces = []
        yield pa.RecordBatch.from_pylist(pieces, _PIECE_SCHEMA)

    return select_texts(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        self.lengths = []
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest item length that fits in `free_space`, or 0 if none does."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the best-fitting pair, if any. Ties prefer balanced pairs, to save small items."""
        best_pair = ()
        for index in reversed(range(bisect_right(self.lengths, free_space // 2))):
            shorter = self.lengths[index]
            longer = self.longest(free_space - shorter)
            if shorter + longer > sum(best_pair) and (
                longer > shorter or len(self._items[shorter]) > 1
            ):
                best_pair = (longer, shorter)
                if sum(best_pair) == free_space:
                    break
        return best_pair


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into `lengths`. Items of equal length are packed in input order.

    Each bin is filled greedily, longest first. Its smallest item is then swapped for a pair if that wastes less space.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be from 1 to {capacity}")
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        min_length = lengths[items[-1]]
        if (
            free_space
            and len(items) > 1
            and sum(pair := unpacked.tightest_pair(free_space + min_length))
            > min_length
        ):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(items.pop(), min_length)
            items += replacements
        yield items


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and an `offset`. Offsets run from 0 without gaps.

    Existing columns with those two names are replaced, and all others pass through. Sequence ids are arbitrary.
    """
    # Materialize the rows to keep their generated ids stable, so a retried task sees the same pool.
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("number"),
        "length",
        F.struct("*").alias("row"),
    )
    stored = save(indexed, f"length != {capacity}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        order = np.argsort(pool["number"].to_numpy())
        row_ids = pool["number"].to_numpy()
        lengths = pool["length"].to_numpy()
        sequence_ids = np.empty(len(pool), np.int64)
        offsets = np.empty(len(pool), np.int64)
        for items in best_two_fit(lengths[order].tolist(), capacity):
            indices = order[items]
            sequence_ids[indices], offsets[indices] = (
                row_ids[indices[0]],
                lengths_to_offsets(lengths[indices])[:-1],
            )
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    full_pieces = stored.rows.filter(f"length = {capacity}").selectExpr(
        "row", "number AS sequence_id", "0L AS offset"
    )
    pool_id = F.pmod(F.xxhash64("number"), F.lit(stored.count // pool_pieces + 1))
    pools = (
        stored.rows.filter(f"length != {capacity}")
        .withColumn("pool", pool_id)
        .groupBy("pool")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return (
        pools.applyInArrow(pack_pool, full_pieces.schema)
        .unionByName(full_pieces)
        .select(*passthrough_cols, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
