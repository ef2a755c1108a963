"""Top-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, spark_partition_id


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with their 1-based rank in `place`.

    Spark applies the rank limit within each task before shuffling, so at most `k` rows per key
    and task are shuffled, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= k)
    return top_rows.withColumn("place", col("place").cast("long"))


def top_k_distinct_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Like `top_k_per_key`, but count duplicate rows once. Distinct rows must not tie on `order`.

    Only the top rows of each partition are deduplicated, which avoids shuffling the whole input.
    """
    partition_rank = dense_rank().over(
        Window.partitionBy(*keys, "_task").orderBy(*order)
    )
    candidates = (
        df.withColumn("_task", spark_partition_id())
        .withColumn("_rank", partition_rank)
        .filter(col("_rank") <= k)
    )
    return top_k_per_key(candidates.select(*df.columns).distinct(), keys, order, k)
