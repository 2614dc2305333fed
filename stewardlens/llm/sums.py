"""Sum fixed-shape arrays, such as histograms or model weights, across DataFrame partitions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the sum of all arrays that `partition_fn` produces from each partition's batches.

    Spark computes the element-wise sum, so the driver collects only one array regardless of the partition count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(partition_fn(batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    collected, total = sums.toArrow(), np.zeros(shape)
    total.flat[collected["cell"].to_numpy()] = collected["value"].to_numpy()
    return total
