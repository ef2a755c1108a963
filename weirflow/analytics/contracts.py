"""Contract usage analytics. Rows are deduplicated, and addresses are matched exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    desc,
    struct,
    when,
)

from weirflow.functions import transactions as tx
from weirflow.functions.amounts import mean, zero_if_null, safe_divide, total
from weirflow.functions.clock import utc_date
from weirflow.operators.copies import deduplicate_by_key
from weirflow.operators.overlap import find_most_similar_sets
from weirflow.operators.ranking import top_k_per_key
from weirflow.operators.skew import HotKeys, duplicate_salt
from weirflow.scratch import materialize


def top_gas_consumers(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` recipients per day by gas used, with their share of the daily total."""
    usage = deduplicate_by_key(
        transactions.dropna(subset=["to_address", "receipt_gas_used"]),
        utc_date("block_timestamp").alias("block_date"),
        "to_address",
        "from_address",
        "receipt_gas_used",
    )
    recipients = materialize(
        usage.groupBy("block_date", "to_address").agg(
            count("*").alias("tx_count"),
            countDistinct("from_address").alias("sender_count"),
            F.sum("receipt_gas_used").alias("gas_used"),
        ),
        "recipients",
    )
    daily_totals = recipients.groupBy("block_date").agg(
        total("gas_used").alias("day_gas")
    )
    top_consumers = top_k_per_key(
        recipients, ["block_date"], [desc("gas_used"), "to_address"], k
    )
    return top_consumers.join(daily_totals, "block_date").select(
        "block_date",
        "place",
        "to_address",
        "tx_count",
        "sender_count",
        "gas_used",
        safe_divide(col("gas_used"), col("day_gas")).alias("gas_share"),
    )


def adoption(transactions: DataFrame) -> DataFrame:
    """Return each created contract with its creator and call statistics since creation."""
    is_creation = (
        col("to_address").isNull() & col("receipt_contract_address").isNotNull()
    )
    first_tx = F.min(struct("block_timestamp", "hash", "from_address"))
    contracts = materialize(
        transactions.filter(is_creation & ~tx.is_failed())
        .groupBy(col("receipt_contract_address").alias("to_address"))
        .agg(
            first_tx["from_address"].alias("creator"),
            first_tx["block_timestamp"].alias("created_at"),
        ),
        "contracts",
    )
    calls_since_creation = (
        HotKeys.of(transactions, "to_address")
        .join(transactions, contracts.drop("creator"), ["to_address"], duplicate_salt())
        .filter(col("block_timestamp") >= col("created_at"))
    )
    usage = (
        deduplicate_by_key(
            calls_since_creation,
            "to_address",
            "from_address",
            "block_timestamp",
            "receipt_status",
        )
        .groupBy("to_address")
        .agg(
            count("*").alias("call_count"),
            count_if(tx.is_failed()).alias("failed_calls"),
            countDistinct("from_address").alias("caller_count"),
            F.min("block_timestamp").alias("first_call_at"),
        )
    )
    return contracts.join(usage, "to_address", "left").select(
        col("to_address").alias("contract_address"),
        "creator",
        "created_at",
        *(
            zero_if_null(name).alias(name)
            for name in ("call_count", "failed_calls", "caller_count")
        ),
        "first_call_at",
    )


def method_usage(transactions: DataFrame) -> DataFrame:
    """Aggregate calls, callers, failure rate, mean gas and failed-call fees per contract method."""
    calls = transactions.withColumn("selector", tx.method_selector()).dropna(
        subset=["to_address", "selector"]
    )
    receipt_cols = ["receipt_status", "receipt_gas_used", "gas_price"]
    return (
        deduplicate_by_key(
            calls, "to_address", "selector", "from_address", *receipt_cols
        )
        .groupBy("to_address", "selector")
        .agg(
            count("*").alias("call_count"),
            countDistinct("from_address").alias("caller_count"),
            safe_divide(count_if(tx.is_failed()), count("receipt_status")).alias(
                "failure_rate"
            ),
            mean("receipt_gas_used").alias("avg_gas_used"),
            total(when(tx.is_failed(), tx.fee())).alias("wasted_fee_wei"),
        )
    )


def token_transfers(transactions: DataFrame) -> DataFrame:
    """Decode executed token transfers from call data, since `value` only records ether."""
    transfers = transactions.filter(
        col("to_address").isNotNull()
        & ~tx.is_failed()
        & tx.calls_method(tx.TOKEN_TRANSFER_SELECTOR, 2)
    )
    return deduplicate_by_key(
        transfers,
        "hash",
        "block_timestamp",
        col("to_address").alias("token_address"),
        col("from_address").alias("sender"),
        tx.decode_address(tx.call_argument(0)).alias("recipient"),
        tx.word_as_amount(tx.call_argument(1)).alias("amount"),
    )


def audience_overlap(transactions: DataFrame, k: int = 5) -> DataFrame:
    """For each called contract, return the `k` others with the most similar caller sets."""
    calls = transactions.filter(col("to_address").isNotNull() & tx.has_call_data())
    contract_callers = calls.select("to_address", "from_address").toDF("set", "member")
    return find_most_similar_sets(contract_callers, k).toDF(
        "contract_address", "place", "other_address", "shared_callers", "similarity"
    )
