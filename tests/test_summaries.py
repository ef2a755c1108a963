"""Test that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_rows, run_sql
from tests.rows import CHAIN_START_TIME
from weirflow.analytics import summaries
from weirflow.plans import sql_parts as sql
from weirflow.plans.summaries import approx_active_senders, approx_fee_quantiles

SNAPSHOTS = pytest.mark.parametrize("snapshot", ["sample", "awkward_snapshot"])


@SNAPSHOTS
def test_sender_estimates_are_within_five_percent(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    query = f"SELECT block_timestamp::DATE, from_address FROM {sql.STORED_TRANSACTIONS}"
    sender_activity = collect_sorted_rows(run_sql(query, snapshot_dir))

    estimates = collect_sorted_rows(approx_active_senders(spark, snapshot_dir))
    assert {day for day, *_ in estimates} == {day for day, _ in sender_activity}
    for day, *approx_counts in estimates:
        for window_days, approx_count in zip((1, 7), approx_counts):
            exact_count = len(
                {
                    sender
                    for active_day, sender in sender_activity
                    if 0 <= (day - active_day).days < window_days
                }
            )
            assert approx_count == pytest.approx(exact_count, rel=0.05)


def test_high_cardinality_sender_sketch_stays_small_and_accurate(spark):
    senders_df = spark.range(300_000).selectExpr("string(id) AS from_address")
    sketches_df = summaries.sender_sketches(
        senders_df.withColumn("block_timestamp", lit(CHAIN_START_TIME))
    )
    assert len(sketches_df.first().sketch) < 17_000
    assert summaries.active_senders(sketches_df).first()[1:] == pytest.approx(
        [300_000] * 2, rel=0.03
    )


@SNAPSHOTS
def test_fee_quantile_rank_error_is_within_half_a_percent(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    query = f"""
        SELECT block_timestamp::DATE, {sql.TRANSACTION_KIND_EXPR}, list_sort(list({sql.FEE_EXPR} / 1e18))
        FROM {sql.STORED_TRANSACTIONS} WHERE {sql.FEE_EXPR} IS NOT NULL GROUP BY ALL"""
    fees_by_group = {
        (day, kind): fees
        for day, kind, fees in collect_sorted_rows(run_sql(query, snapshot_dir))
    }

    for day, kind, count, *estimates in collect_sorted_rows(
        approx_fee_quantiles(spark, snapshot_dir)
    ):
        fees = fees_by_group.pop((day, kind))
        assert count == len(fees) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = fees[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = fees[min(math.ceil((quantile + 0.005) * count), count) - 1]
            assert lower_bound * (1 - 1e-12) <= estimate <= upper_bound * (1 + 1e-12)
    assert not fees_by_group


def test_finds_heavy_hitter_among_high_cardinality_recipients(spark):
    recipient_expr = "CASE WHEN id % 200 = 7 THEN '' WHEN id % 250 = 0 THEN 'light' ELSE string(id) END"
    recipients_df = spark.range(100_000).selectExpr(f"{recipient_expr} AS to_address")
    assert collect_sorted_rows(summaries.heavy_recipients(recipients_df)) == [
        ("", 500, 100_000)
    ]
