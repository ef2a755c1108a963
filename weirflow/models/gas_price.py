"""Forecast the next hour's median gas price."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    exp,
    lit,
    log1p,
    min_by,
    sin,
    struct,
    tanh,
    unix_micros,
)

from weirflow.analytics.fees import hourly_median_price
from weirflow.functions import clock
from weirflow.functions.amounts import WEI_PER_GWEI
from weirflow.models.features import get_holdout_start_date
from weirflow.scratch import ScratchTable

# L2 penalty in equivalent hours of data, so shorter histories are regularised more strongly.
_PRIOR_HOURS = 0.05

# Frequencies, in cycles per day, of the Fourier terms that model daily seasonality.
_PEAKS = (1, 2)


def forecast_hourly_prices(transactions: DataFrame) -> DataFrame:
    """Return the actual, previous and forecast median price in gwei per hour of the last three days.

    Prices show daily seasonality, short-term momentum and mean reversion after spikes. The change
    in log price since the previous hour with a price is therefore regressed on that hour's level,
    trend and closing price, and on the time of day of both hours. The model trains on earlier days.
    With less training data the forecast stays closer to the previous price, and with none it equals it.
    """
    prices = hourly_median_price(transactions).join(
        _get_closing_prices(transactions), "bucket_start"
    )
    hourly_table = ScratchTable(
        _with_time_series_features(prices), "hours", latest=F.max("day")
    )
    is_holdout = col("day") >= get_holdout_start_date(hourly_table.measured["latest"])
    examples = hourly_table.rows.withColumn(
        "features", array_to_vector(col("features"))
    )
    train = examples.filter(~is_holdout).dropna()
    holdout = examples.filter(is_holdout)

    log_change = lit(0.0)
    if num_examples := train.count():
        ridge = LinearRegression(
            labelCol="change", regParam=_PRIOR_HOURS / num_examples, solver="normal"
        )
        # Disable standardisation so a near-constant training feature cannot get a huge coefficient.
        holdout = ridge.setStandardization(False).fit(train).transform(holdout)
        log_change = col("prediction")
    forecast = col("previous_gwei") * exp(log_change)
    return holdout.select(
        "bucket_start",
        "actual_gwei",
        "previous_gwei",
        coalesce(forecast, lit(0.0)).alias("forecast_gwei"),
    )


def _get_closing_prices(transactions: DataFrame) -> DataFrame:
    """Return the minimum gas price in the last block of each hour."""
    closing_price = min_by(
        "gas_price", struct(-unix_micros("block_timestamp"), "gas_price")
    )
    return (
        transactions.filter(col("gas_price").isNotNull())
        .groupBy(clock.utc_hour("block_timestamp").alias("bucket_start"))
        .agg(closing_price.alias("closing_price"))
    )


def _with_time_series_features(prices: DataFrame) -> DataFrame:
    """Add lag and time-of-day features for each hour."""
    # There is only one row per hour, so this unpartitioned window stays small.
    window = Window.orderBy("bucket_start")

    def lag(value: Column, offset: int = 1) -> Column:
        return F.lag(value, offset).over(window)

    price = col("median_price") / WEI_PER_GWEI
    log_price = log1p(price)
    # A single block can be an outlier, so bound the closing price's influence with tanh.
    closing_gap = tanh(log1p(col("closing_price") / WEI_PER_GWEI) - log_price)
    phase = unix_micros("bucket_start") % clock.DAY * (2 * math.pi / clock.DAY)
    terms = [lag(log_price), lag(log_price) - lag(log_price, 2), lag(closing_gap)]
    terms += [
        f(k * angle)
        for angle in (phase, lag(phase))
        for k in _PEAKS
        for f in (sin, cos)
    ]
    return prices.select(
        "bucket_start",
        clock.utc_date("bucket_start").alias("day"),
        price.alias("actual_gwei"),
        lag(price).alias("previous_gwei"),
        (log_price - lag(log_price)).alias("change"),
        array(*(coalesce(term, lit(0.0)) for term in terms)).alias("features"),
    )
