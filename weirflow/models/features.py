"""Pre-execution transaction features and the date-based train/holdout split."""

from datetime import date, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from weirflow.functions import transactions as tx
from weirflow.functions.clock import utc_date
from weirflow.operators.copies import deduplicate_by_key
from weirflow.scratch import ScratchTable

HOLDOUT_DAYS = 3

HASHED_FEATURES = 1 << 16


def get_holdout_start_date(latest_date: date | None) -> date:
    return (
        latest_date - timedelta(days=HOLDOUT_DAYS - 1)
        if latest_date
        else date(1970, 1, 1)
    )


def split_by_date(
    transactions: DataFrame, outcome: Column
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into training and holdout sets.

    The holdout set has all transactions from the last three days; the training set has the earlier
    ones with a non-null outcome. Both contain `hash`, `outcome` and the features `method`,
    `contract`, `allowance` (the gas limit) and `pays`. No feature is derived from a receipt.
    """
    is_call = tx.kind() == "call"
    examples = deduplicate_by_key(
        transactions,
        "hash",
        utc_date("block_timestamp").alias("day"),
        outcome.alias("outcome"),
        coalesce(when(is_call, tx.method_selector()), tx.kind()).alias("method"),
        when(is_call, col("to_address")).alias("contract"),
        when(col("gas") > 0, col("gas")).alias("allowance"),
        (col("value") > 0).alias("pays"),
    )
    table = ScratchTable(examples, "examples", latest=F.max("day"))
    is_holdout = col("day") >= get_holdout_start_date(table.measured["latest"])
    return table.rows.filter(
        ~is_holdout & col("outcome").isNotNull()
    ), table.rows.filter(is_holdout)


def contract_method() -> Column:
    """Return the `contract:method` categorical feature, or null if no contract is called."""
    return concat("contract", lit(":"), "method")


def with_feature_vector(df: DataFrame, columns: list[str]) -> DataFrame:
    """Hash categorical and numeric columns into the sparse vector column `features`.

    Feature hashing needs no contract vocabulary, so there is no join or collect, the model has a
    fixed size, and null or unseen values contribute nothing.
    """
    hasher = FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(df)
