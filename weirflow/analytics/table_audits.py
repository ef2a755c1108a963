"""Data quality checks for missing, duplicate and malformed rows in the serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    substring,
    when,
)

from weirflow.functions.amounts import to_decimal, fits_double, zero_if_null
from weirflow.functions.clock import utc_date
from weirflow.functions.transactions import is_address, is_hex_bytes
from weirflow.operators.copies import deduplicate_by_key
from weirflow.operators.ordered import integer_chunk, look_back
from weirflow.operators.skew import HotKeys
from weirflow.schemas import LONG, TRANSACTIONS, WEI, Dataset
from weirflow.scratch import materialize

INT32_MAX = 2**31 - 1


def narrow_type_losses(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the values per numeric column that would overflow or lose precision if downcast.

    The narrower schema uses a double for the transaction value and 32-bit integers elsewhere.
    """
    numeric_columns = [
        field.name for field in dataset.schema if field.dataType in (LONG, WEI)
    ]

    def build_column_stats(name: str):
        column = col(name)
        is_amount = dataset is TRANSACTIONS and name == "value"
        is_lossy = ~fits_double(column) if is_amount else column > INT32_MAX
        return struct(
            lit(dataset.name).alias("table_name"),
            lit(name).alias("column_name"),
            count(column).alias("value_count"),
            count_if(column.isNull()).alias("null_count"),
            to_decimal(F.min(column)).alias("min_value"),
            to_decimal(F.max(column)).alias("max_value"),
            count_if(is_lossy).alias("lossy_count"),
        )

    stats_df = deduplicate_by_key(rows, *numeric_columns).agg(
        array(*map(build_column_stats, numeric_columns)).alias("reports")
    )
    return stats_df.select(inline("reports"))


def transaction_quality(transactions: DataFrame) -> DataFrame:
    """Count duplicate rows and transactions failing each quality check, per day."""
    failure_conditions = {
        "bad_address": ~is_address(col("from_address"))
        | ~is_address(col("to_address")),
        "bad_input": ~is_hex_bytes(col("input")),
        "missing_fee": col("gas_price").isNull() | col("receipt_gas_used").isNull(),
        "missing_value": col("value").isNull(),
        "gas_overrun": col("receipt_gas_used") > col("gas"),
    }
    return (
        transactions.withColumns(
            {"block_date": utc_date("block_timestamp"), **failure_conditions}
        )
        .groupBy("hash", "block_date", *failure_conditions)
        .agg((count("*") - 1).alias("repeats"))
        .groupBy("block_date")
        .agg(
            count("*").alias("tx_count"),
            F.sum("repeats").alias("repeated_rows"),
            *(count_if(name).alias(name) for name in failure_conditions),
        )
    )


def missing_ranges(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find gaps in block heights and count the stored transactions in each gap."""
    tx_heights_df = deduplicate_by_key(
        transactions, col("block_number").alias("height"), lit(False).alias("block")
    )
    heights_df = materialize(
        tx_heights_df.union(blocks.select("number", lit(True)))
        .groupBy("height")
        .agg(
            bool_or("block").alias("stored"), count_if(~col("block")).alias("tx_count")
        ),
        "heights",
    )
    # Heights in a gap and the block after it share the same preceding block, so group by that.
    stored_height = when(col("stored"), col("height"))
    gaps_df = (
        look_back(
            heights_df, [], "height", [integer_chunk("height")], below=stored_height
        )
        .filter(~col("stored") | (col("height") - col("below") > 1))
        .groupBy("below")
        .agg(
            F.max(stored_height).alias("above"),
            F.sum(when(col("stored"), 0).otherwise(col("tx_count"))).alias(
                "stranded_tx"
            ),
        )
    )
    return gaps_df.dropna().select(
        (col("below") + 1).alias("first_missing"),
        (col("above") - 1).alias("last_missing"),
        (col("above") - col("below") - 1).alias("missing_count"),
        "stranded_tx",
    )


def reconcile_blocks(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare declared and stored transaction count and gas for each block hash in either table."""
    declared_df = deduplicate_by_key(
        blocks, "hash", "number", "transaction_count", "gas_used"
    ).toDF("block_hash", "number", "declared_count", "declared_gas")
    stored_df = (
        deduplicate_by_key(
            transactions, "block_hash", "block_number", "receipt_gas_used"
        )
        .groupBy("block_hash")
        .agg(
            F.min("block_number").alias("claimed_number"),
            count("*").alias("count"),
            F.sum("receipt_gas_used").alias("gas"),
        )
    )
    status = (
        when(col("number").isNull(), "no_block")
        .when(
            col("declared_count").isNull() | col("declared_gas").isNull(), "undeclared"
        )
        .when(col("declared_count") != zero_if_null("count"), "count_mismatch")
        .when(col("declared_gas") != zero_if_null("gas"), "gas_mismatch")
        .otherwise("ok")
    )
    return declared_df.join(stored_df, "block_hash", "full").select(
        "block_hash",
        coalesce("number", "claimed_number").alias("block_number"),
        "declared_count",
        zero_if_null("count").alias("stored_count"),
        "declared_gas",
        zero_if_null("gas").alias("stored_gas"),
        status.alias("verdict"),
    )


def cumulative_gas_breaks(transactions: DataFrame) -> DataFrame:
    """Find transactions whose cumulative gas is inconsistent with the previous one in the block."""
    order_cols = ["transaction_index", "hash"]
    cumulative_col = "receipt_cumulative_gas_used"
    is_hot_key = HotKeys.of(transactions, "block_hash").contain("block_hash")
    with_previous_df = look_back(
        deduplicate_by_key(
            transactions, "block_hash", *order_cols, "receipt_gas_used", cumulative_col
        ),
        keys=["block_hash"],
        order=order_cols,
        # Split skewed blocks by index, then by the hash's first byte in case of duplicate indexes.
        chunks=[
            when(is_hot_key, integer_chunk("transaction_index")),
            when(is_hot_key, struct("transaction_index", substring("hash", 1, 4))),
        ],
        previous=struct(*order_cols, cumulative_col),
    )
    previous_total = when(col("previous").isNull(), 0).otherwise(
        col("previous")[cumulative_col]
    )
    expected = previous_total + col("receipt_gas_used")
    return with_previous_df.filter(col(cumulative_col) != expected).select(
        "hash",
        "block_hash",
        "transaction_index",
        col("previous.transaction_index").alias("previous_index"),
        expected.alias("expected_cumulative"),
        (col(cumulative_col) - expected).alias("unexplained_gas"),
    )


def nonce_anomalies(transactions: DataFrame) -> DataFrame:
    """Find nonces that a sender reused or that follow a gap in the sender's sequence."""
    nonces_df = (
        deduplicate_by_key(transactions, "from_address", "nonce", "block_number")
        .groupBy("from_address", "nonce")
        .agg(count("*").alias("tx_count"), F.min("block_number").alias("first_block"))
    )
    chunk = integer_chunk("nonce")
    return (
        look_back(nonces_df, ["from_address"], "nonce", [chunk], previous=col("nonce"))
        .withColumn("skipped_before", zero_if_null(col("nonce") - col("previous") - 1))
        .filter((col("tx_count") > 1) | (col("skipped_before") > 0))
        .drop("previous")
    )
