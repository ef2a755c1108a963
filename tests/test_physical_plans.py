"""Test the physical plan properties that determine how queries perform at scale."""

import re
from unittest.mock import patch

import pytest

from weirflow.analytics import payments, table_audits
from weirflow.operators import ordered
from weirflow.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, sample):
    """Provide a function that runs a query with auto-broadcast disabled and returns its final plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_executed_plan(name: str) -> str:
        result_df = QUERIES[name](session, sample)
        result_df.collect()
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )

    return get_executed_plan


@pytest.mark.parametrize(
    "name",
    [
        "avg_ether_cost_per_tx",
        "transaction_fee_breakdown",
        "address_daily_ledger",
        "sender_nonce_audit",
    ],
)
def test_unused_call_data_column_is_pruned(plan_of, name):
    assert "input:string" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["cost_cube", "method_usage", "transaction_quality_report"]
)
def test_call_data_is_reduced_before_shuffle(plan_of, name):
    assert not re.search(r"(Exchange|Aggregate).*\binput#", plan_of(name))


def test_topic_filter_is_pushed_down_and_payload_is_parsed_once(plan_of):
    plan = plan_of("history_transaction_cost")
    assert "EqualTo(topic,eth_transactions)" in plan
    assert plan.count("from_json(StructField(row") == 1


@pytest.mark.parametrize(
    "name", ["json_encode", "decode_transaction_records", "csv_scan_blocks"]
)
def test_conversions_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name", ["largest_transfers", "top_gas_consumers", "stratified_transaction_sample"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["hourly_gas_price_percentiles", "cost_cube", "stratified_transaction_sample"],
)
def test_two_pass_queries_use_single_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize("name", ["sender_nonce_audit", "round_trip_transfers"])
def test_window_partitions_stay_bounded_under_key_skew(spark, sample, name):
    """Every row must have a chunk, so that a window spans either one chunk or one row per chunk."""
    chunk_tables = []

    def look_back_spy(df, keys, order, chunks, *args, **kwargs):
        chunk_tables.append(df.select(*chunks).toArrow())
        return ordered.look_back(df, keys, order, chunks, *args, **kwargs)

    with patch.object(table_audits, "look_back", look_back_spy):
        with patch.object(payments, "look_back", look_back_spy):
            QUERIES[name](spark, sample)
    ((chunk_ids,),) = [table.columns for table in chunk_tables]
    assert len(chunk_ids) and not chunk_ids.null_count


@pytest.mark.parametrize(
    "name", ["missing_block_ranges", "round_trip_transfers", "late_record_audit"]
)
def test_range_conditions_avoid_nested_loop_and_cartesian_joins(plan_of, name):
    assert not re.search("NestedLoop|Cartesian", plan_of(name))
