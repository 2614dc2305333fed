"""Working on Arrow batches inside a task, in portions of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text is processed in portions of about this size. A longer document makes a portion of its own.
CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of `range(start, start + length)` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by where the last one ends."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into slices whose sizes add up to at most `limit`, or that hold a single item."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, last)
        first = last


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of `texts` that hold about `limit` bytes each."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    returns: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """A column of type `returns`, computed by a `kernel` that gives one value for each text of a portion."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for portion in chunk_texts(texts, limit):
                yield kernel(texts[portion].cast(pa.string()))

    return F.arrow_udf(apply, returns)(text)


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Recut batches that are sorted by an integer `key`, so that no group straddles two of them."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (pending and pending[-1][key][0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*pending, batch[:last_group]])
            pending = []
        pending.append(batch[last_group:])
    if pending:
        yield pa.Table.from_batches(pending)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut flat values into lists at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers in a column of lists, end to end."""
    return pc.list_flatten(column).to_numpy()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
