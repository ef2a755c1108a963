"""Map-side deduplication, a streaming substitute for partial aggregation.

Streaming deduplication shuffles every input row, so this step runs first to reduce the input. It
processes one bounded Arrow batch at a time, is stateless and needs no shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_duplicates_within_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch.

    A hot key that accounts for a third of all rows is reduced about 3,000-fold.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "at", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )
            yield batch.take(first_indices["at_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
