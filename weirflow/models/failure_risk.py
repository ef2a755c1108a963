"""Predict the probability that a transaction fails and wastes its fee."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, floor, lit, log2

from weirflow.models.features import contract_method, split_by_date, with_feature_vector
from weirflow.scratch import ScratchTable, scratch_folder

# L2 penalty in pseudo-observations. Shrinks coefficients towards 0 so rare methods stay near the mean.
PRIOR_STRENGTH = 1.0


def predict_failure_probabilities(
    transactions: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return (hash, failed, failure_probability) for the last three days, training on earlier days.

    Fits a logistic regression on the method, contract and gas limit bucket. All features are
    categorical, so it trains on count-weighted combinations rather than individual transactions.
    If the training data lacks either class, every transaction gets the smoothed overall failure rate.
    """
    features = {
        "method": col("method"),
        "contract_method": contract_method(),
        "allowance_band": floor(log2("allowance")).cast("string"),
        "pays": col("pays"),
    }
    train, holdout = split_by_date(transactions, col("receipt_status") == 0)
    label = col("outcome").cast("double").alias("label")
    train_table = ScratchTable(
        train.withColumns(features).groupBy(*features, label).count(),
        "failure-cases",
        examples=F.sum("count"),
        failures=F.sum(col("count") * col("label")),
    )
    num_examples, num_failures = (
        train_table.measured[name] or 0 for name in ("examples", "failures")
    )

    probability = lit((num_failures + 1) / (num_examples + 2))
    if 0 < num_failures < num_examples:
        model = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_STRENGTH / num_examples,
            standardization=False,
            maxIter=iterations,
        ).fit(with_feature_vector(train_table.rows, list(features)))
        # Save and reload to drop the training summary, which cannot always be serialised to executors.
        model_path = scratch_folder(transactions.sparkSession, "failure-model")
        model.save(model_path)
        holdout_features = with_feature_vector(
            holdout.withColumns(features), list(features)
        )
        holdout = LogisticRegressionModel.load(model_path).transform(holdout_features)
        probability = bround(vector_to_array(col("probability"))[1], 6)
    return holdout.select(
        "hash", col("outcome").alias("failed"), probability.alias("failure_probability")
    )
