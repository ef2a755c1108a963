"""Test the models on held-out rows, empty or constant training data, and edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.compare import collect_dicts
from tests.rows import timestamp_at, make_df, make_payments, make_transaction
from weirflow.models import failure_risk, gas_price, gas_used, segments
from weirflow.sources.snapshot import Snapshot


def table(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(pdf.columns[0], verify_integrity=True).sort_index()


@pytest.fixture(scope="module")
def transactions(spark, sample):
    return Snapshot(spark, sample).transactions()


@pytest.fixture(scope="module")
def history(transactions) -> pd.DataFrame:
    """Return the sample transactions, with the last three days flagged as `held_out`."""
    pdf = table(
        transactions.select("hash", "block_timestamp", "receipt_gas_used").distinct()
    )
    days = pdf.block_timestamp.dt.tz_convert(None).dt.floor("D")
    return pdf.assign(held_out=days > days.max() - pd.Timedelta(days=3))


@pytest.fixture(scope="module")
def with_forged_receipts(transactions, history):
    is_held_out = col("hash").isin(list(history.index[history.held_out]))
    receipt_columns = (
        "receipt_status",
        "receipt_gas_used",
        "receipt_cumulative_gas_used",
    )
    return transactions.withColumns(
        {c: when(is_held_out, 0).otherwise(col(c)) for c in receipt_columns}
    )


def test_forecast_learns_upward_trend_from_short_history(spark):
    timestamps = [timestamp_at(hours=hour) for hour in range(12, 25)] + [
        timestamp_at(days=3)
    ]
    rows = [
        make_transaction(f"t{n}", block_timestamp=timestamp, gas_price=10**12 * 2**n)
        for n, timestamp in enumerate(timestamps)
    ]
    first_forecast = table(gas_price.forecast_hourly_prices(make_df(spark, rows))).iloc[
        0
    ]
    assert first_forecast.forecast_gwei == pytest.approx(
        first_forecast.actual_gwei, rel=0.01
    )


@pytest.mark.parametrize("earlier", [0, 1, 60], ids="{} earlier rows".format)
def test_models_handle_empty_or_constant_training_data(spark, earlier):
    null_fields = dict.fromkeys(
        ["to_address", "value", "gas", "input", "receipt_status"]
    )
    train_rows = [
        make_transaction(f"t{hour}", block_timestamp=timestamp_at(hours=hour))
        for hour in range(earlier)
    ]
    df = make_df(
        spark,
        [
            *train_rows,
            make_transaction(
                "last", block_timestamp=timestamp_at(days=9), **null_fields
            ),
        ],
    )

    (risk_prediction,) = collect_dicts(failure_risk.predict_failure_probabilities(df))
    (gas_prediction,) = collect_dicts(gas_used.predict_gas_used(df))
    (price_forecast,) = collect_dicts(gas_price.forecast_hourly_prices(df))
    assert (
        risk_prediction["failed"] is None
        and 0 < risk_prediction["failure_probability"] <= 0.5
    )
    assert gas_prediction["predicted_gas"] == pytest.approx(21_000)
    assert price_forecast["forecast_gwei"] == pytest.approx(50 if earlier else 0)


def test_identical_senders_share_a_segment(spark):
    df = make_df(spark, make_payments([(f"s{number}", "shop") for number in range(3)]))
    assert table(segments.segment_senders(df)).segment.nunique() == 1
