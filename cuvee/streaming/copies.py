"""Streaming deduplication of redelivered rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row seen for each `key`, which must be non-null. State stores only the keys.

    Spark's streaming deduplication has no map-side step, so a heavily duplicated key would skew
    the shuffle and overload one task. Each Arrow batch is therefore deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(keys, return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
