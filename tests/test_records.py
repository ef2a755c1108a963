"""Test message encoding and decoding. The malformed payloads are synthetic."""

import json

import pytest

from tests.compare import assert_same_rows, collect_dicts
from tests.rows import (
    timestamp_at,
    make_df,
    to_json_payload,
    make_record,
    make_transaction,
)
from weirflow.plans.decoding import json_decode, struct_flatten
from weirflow.schemas import DATASETS, RECORD_SCHEMA, TRANSACTIONS
from weirflow.sources import records
from weirflow.sources.snapshot import Snapshot

VALID_PAYLOAD = to_json_payload(make_transaction("a"))
MALFORMED_PAYLOADS = [
    " ",
    "ping",
    "7",
    "null",
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD[:60],
    VALID_PAYLOAD + " trailing",
    VALID_PAYLOAD + "}",
    VALID_PAYLOAD + VALID_PAYLOAD,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    VALID_PAYLOAD + ',"x":1',
    f'7,"row":{VALID_PAYLOAD}',
    f'{VALID_PAYLOAD},"row":{VALID_PAYLOAD}',
    VALID_PAYLOAD + '],"x":[1',
    VALID_PAYLOAD + ',{"end":true}]}',
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("21000", "true")[:-5],
    VALID_PAYLOAD.replace('alice"', "alice\n"),
    VALID_PAYLOAD.encode().replace(b"alice", b"\xff\xfe"),
]


def make_records_df(spark, payloads):
    return make_df(
        spark,
        [make_record(n, payload) for n, payload in enumerate(payloads)],
        RECORD_SCHEMA,
    )


def decode_payloads(spark, *payloads) -> list[dict]:
    """Decode each payload and return its non-null columns."""
    decoded_df = records.decode(make_records_df(spark, payloads), TRANSACTIONS).select(
        TRANSACTIONS.columns
    )
    return [
        {k: v for k, v in row.items() if v is not None}
        for row in collect_dicts(decoded_df)
    ]


def test_encoded_payloads_are_compact_ordered_and_lossless(spark):
    row = make_transaction("K", value=10**30 + 1, to_address=None, input='é"\\\n😀')
    row["block_timestamp"] = timestamp_at(seconds=11, microseconds=120)
    assert collect_dicts(records.encode(make_df(spark, [row]), TRANSACTIONS)) == [
        {
            "topic": "eth_transactions",
            "record_key": "K",
            "payload": to_json_payload(row),
        }
    ]


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_encode_decode_round_trip(spark, awkward_snapshot, dataset):
    original_df = Snapshot(spark, awkward_snapshot).table(dataset)
    decoded_df = records.decode(records.encode(original_df, dataset), dataset)
    assert_same_rows(decoded_df.select(dataset.columns), original_df)


def test_fields_match_by_exact_top_level_name(spark):
    fields = {
        "relay": {"hash": "inner", "value": "1"},
        "value": 5,
        "Nonce": 1,
        "hash": "outer",
    }
    assert decode_payloads(spark, json.dumps(fields, indent=1)) == [
        {"hash": "outer", "value": 5}
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_values = {
        "gas": ['"21000"', "true", "1.5", '{"gas":1}', "[1]", str(2**63)],
        "value": ['"12"', "1.5", "1E38", "false", '""'],
        "block_timestamp": ["1648771211", '"2022"', '"pending"'],
    }
    payloads = [
        f'{{"hash":"a","{name}":{v},"nonce":2}}'
        for name in invalid_values
        for v in invalid_values[name]
    ]
    assert decode_payloads(spark, *payloads) == [{"hash": "a", "nonce": 2}] * len(
        payloads
    )


def test_decode_handles_exponents_timezone_offsets_and_string_coercion(spark):
    payload = """{"hash": 12, "input": [true], "value": 1.000000000000000001E18,
        "block_timestamp": "2022-04-01T02:00:00.000001+02:00"}"""
    expected = {"hash": "12", "input": "[true]", "value": 10**18 + 1}
    assert decode_payloads(spark, payload) == [
        {**expected, "block_timestamp": timestamp_at(microseconds=1)}
    ]


def test_empty_or_malformed_payloads_decode_to_nulls(spark):
    assert decode_payloads(spark, None, "", *MALFORMED_PAYLOADS) == [{}] * (
        len(MALFORMED_PAYLOADS) + 2
    )


def test_truncated_payloads_decode_to_nulls(spark):
    payload = to_json_payload({**make_transaction("a"), "relay": {"hops": [1, 2]}})
    assert not any(
        decode_payloads(spark, *(payload[:length] for length in range(len(payload))))
    )


def test_rejections_include_raw_payload_and_reason(spark):
    incomplete_payload = to_json_payload(
        make_transaction("a", nonce=None, block_hash=None)
    )
    records_df = make_records_df(
        spark, [VALID_PAYLOAD, None, "", incomplete_payload, "{}", *MALFORMED_PAYLOADS]
    )
    rejected = collect_dicts(
        records.rejections(
            records.decode_and_validate(records_df, TRANSACTIONS), TRANSACTIONS
        )
    )

    assert [(row["reason"], row["missing_columns"]) for row in rejected] == [
        *[("empty", None)] * 2,
        ("missing_required", "nonce,block_hash"),
        ("missing_required", ",".join(TRANSACTIONS.required)),
        *[("malformed", None)] * len(MALFORMED_PAYLOADS),
    ]
    assert [row["payload"] for row in rejected] == [
        r["payload"] for r in collect_dicts(records_df)[1:]
    ]


def test_nested_and_flattened_outputs_match(spark, sample):
    nested_df = json_decode(spark, sample).select(
        "partition_id", "record_offset", "block.*"
    )
    assert_same_rows(nested_df, struct_flatten(spark, sample))
