"""Predict a transaction's gas usage, which determines its cost."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    log2,
    rint,
)

from weirflow.models.features import contract_method, split_by_date, with_feature_vector
from weirflow.scratch import ScratchTable

# Gas used by a plain transfer, which is the minimum for any transaction.
BASE_GAS = 21_000

PRIOR_STRENGTH = 1.0


def predict_gas_used(transactions: DataFrame, iterations: int = 20) -> DataFrame:
    """Return (hash, actual_gas, predicted_gas) for the last three days, training on earlier days.

    Fits a ridge regression of log gas on the method, contract and log2 gas limit, rounded to the
    nearest 1/8. Transactions with identical features form one weighted example. Predictions are
    capped at the maximum gas seen in training, and default to `BASE_GAS` without training data.
    """
    features = {
        "method": col("method"),
        "contract_method": contract_method(),
        "has_allowance": col("allowance").isNotNull(),
        "log_allowance": rint(8 * log2(col("allowance") / BASE_GAS)) / 8,
    }
    train, holdout = split_by_date(transactions, col("receipt_gas_used"))
    grouped = (
        train.withColumns(features)
        .groupBy(*features)
        .agg(
            avg(log1p("outcome")).alias("label"),
            F.max("outcome").alias("most"),
            count("*").alias("count"),
        )
    )
    train_table = ScratchTable(
        grouped, "gas-cases", examples=F.sum("count"), most=F.max("most")
    )

    estimate = lit(BASE_GAS)
    if train_table.measured["examples"]:
        model = LinearRegression(
            weightCol="count",
            regParam=PRIOR_STRENGTH / train_table.measured["examples"],
            standardization=False,
            maxIter=iterations,
        ).fit(with_feature_vector(train_table.rows, list(features)))
        holdout_features = with_feature_vector(
            holdout.withColumns(features), list(features)
        )
        holdout = model.transform(holdout_features)
        max_gas = lit(train_table.measured["most"])
        estimate = greatest(least(expm1("prediction"), max_gas), lit(0))
    return holdout.select(
        "hash",
        col("outcome").alias("actual_gas"),
        rint(estimate).alias("predicted_gas"),
    )
