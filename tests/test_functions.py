from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_dicts
from weirflow.functions import amounts, clock, parsing
from weirflow.functions.transactions import word_as_amount


def evaluate(spark, column_fn, values, data_type="string") -> list:
    """Apply `column_fn` to a column of `values` and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [
        row["y"] for row in collect_dicts(df.select(column_fn(col("x")).alias("y")))
    ]


def assert_maps(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parse_long_accepts_only_plain_64_bit_integers(spark):
    valid = {
        "0": 0,
        "007": 7,
        "-5": -5,
        "50000000000": 5 * 10**10,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        str(2**63),
        "1.0",
        "1E3",
        " 1",
        "1 ",
        "1\n",
        "0x10",
        "n/a",
        "١٢",
        "",
        None,
    ]
    assert_maps(spark, parsing.parse_long, {**valid, **dict.fromkeys(invalid)})


def test_parse_amount_returns_exact_value_or_null(spark):
    valid = {
        "1000000000000000001": 10**18 + 1,
        "1.5E18": 15 * 10**17,
        "1.234567890123456789e+18": 1234567890123456789,
        "1200E-2": 12,
        "7.000": 7,
        "0.0E0": 0,
        "9" * 38: 10**38 - 1,
    }
    invalid = [
        "1.5",
        "1.25E1",
        "10.01",
        "5E-1",
        "1E38",
        "1" + "0" * 38,
        "1,000",
        "NaN",
        "1E999999999",
    ]
    assert_maps(spark, parsing.parse_amount, {**valid, **dict.fromkeys(invalid)})


def test_parse_time_normalizes_supported_formats(spark):
    equivalent_timestamps = [
        "2022-04-01 00:00:11",
        "2022-04-01 00:00:11 UTC",
        "2022-04-01T00:00:11Z",
        "2022-03-31T19:00:11.000-05:00",
        "2022-04-01T05:45:11+05:45",
    ]
    invalid = [
        "2022",
        "2022-04-01",
        "00:00:11",
        "2022-02-30 00:00:00",
        "1648771211",
        "pending",
    ]
    cases = {
        **dict.fromkeys(equivalent_timestamps, datetime(2022, 4, 1, 0, 0, 11)),
        "2022-04-01T00:00:11.123456Z": datetime(2022, 4, 1, 0, 0, 11, 123456),
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, parsing.parse_time, cases)


def test_time_buckets_are_half_open_and_in_utc(spark):
    timestamps = [
        "2022-03-31T23:59:59.999999Z",
        "2022-04-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    hours = evaluate(spark, lambda x: clock.utc_hour(parsing.parse_time(x)), timestamps)
    dates = evaluate(spark, lambda x: clock.utc_date(parsing.parse_time(x)), timestamps)
    assert hours == [
        datetime(2022, 3, 31, 23),
        datetime(2022, 4, 1),
        datetime(1969, 12, 31, 23),
    ]
    assert dates == [date(2022, 3, 31), date(2022, 4, 1), date(1969, 12, 31)]


@pytest.mark.parametrize(
    "wei, count, ether",
    [
        (3 * 10**9 - 1, 3, 0.0),
        (3 * 10**9, 3, 1e-9),
        (30_000_000 * 400 * 10**9, 1, 12.0),
        (10**37, 1, 1e19),
        (None, 0, None),
    ],
)
def test_means_are_truncated_to_whole_gwei(spark, wei, count, ether):
    total = None if wei is None else Decimal(wei)
    means = evaluate(
        spark, lambda x: amounts.mean_in_ether(x, lit(count)), [total], "dec(38,0)"
    )
    assert means == [ether if ether is None else pytest.approx(ether, rel=1e-15, abs=0)]


def test_fits_double_agrees_with_python_floats(spark):
    rng = Random(1)
    numbers = [
        max(2**bits + delta, 0) for bits in range(126) for delta in (-1, 0, 1, 2)
    ]
    numbers += [
        rng.getrandbits(bits) << shift for bits in (53, 54, 55) for shift in range(70)
    ]
    cases = {
        Decimal(number): int(float(number)) == number
        for number in [*numbers, 10**38 - 1]
    }
    assert_maps(spark, amounts.fits_double, cases, "decimal(38,0)")


def test_abi_words_decode_exactly_up_to_38_digits(spark):
    numbers = [0, 2**63, 2**64 - 1, 2**64, 10**38 - 1, 10**38, 2**128, 2**256 - 1]
    assert_maps(
        spark, word_as_amount, {f"{n:064x}": n if n < 10**38 else None for n in numbers}
    )
