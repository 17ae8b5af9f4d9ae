"""Test column functions against hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from fareflow.functions import clock, geo, parsing
from fareflow.functions.limits import beyond_limit
from fareflow.functions.vehicles import standard_vehicle_id
from tests.builders import frame
from tests.compare import rows


def assert_column_mapping(
    spark, column_fn, expected: dict, data_type: str = "string"
) -> None:
    input_df = frame(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(rows(input_df.withColumn("result", column_fn(col("value"))))) == expected
    )


def test_normalizes_vehicle_ids(spark):
    expected = {
        "QZV 15": "QZV-015",
        "qzvx 7_b": "QZV-007",
        "QZV4590": "QZV-4590",
        "QZV0015": "QZV-0015",
        "x9": "X-009",
        "12ab34": "AB-012",
        "AB\n7\n": "AB-007",
        "AB１５": "AB-0１５",
        "straße 1": "STR-001",
        "ß1": "SS-001",
        "é1": "É1",
        "\tspare\xa0": "SPARE",
        "\x1c a b\u3000\x85": "A B",
        "\u200bspare": "\u200bSPARE",
        "42": "42",
        "  ": "",
        None: None,
    }
    assert_column_mapping(spark, standard_vehicle_id, expected)


def test_null_tokens_require_exact_match(spark):
    unchanged = {text: text for text in ("na", " NA", "Null", "none", " ", None)}
    assert_column_mapping(
        spark,
        parsing.without_null_tokens,
        unchanged | dict.fromkeys(parsing.NULL_TOKENS),
    )


def test_parses_timestamps(spark):
    valid = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    }
    invalid = [
        *[
            "2026-02-29 08:00:00",
            "2026-03-08 24:00:00",
            "2026-03-08",
            "2026",
            "2026-03-08 2:30:00",
        ],
        *[
            " 2026-03-08 02:30:00",
            "2026-03-08 02:30:00\n",
            "2026-03-08 02:30:00.1234567",
        ],
        *["2026-03-08 02:30:00+07:00", "0000-01-01 00:00:00", "now", None],
    ]
    assert_column_mapping(spark, parsing.parse_time, valid | dict.fromkeys(invalid))


def test_parses_assignment_dates_as_month_first(spark):
    valid = dict.fromkeys(["3/4/2026", "03/04/2026", "03/4/2026"], date(2026, 3, 4))
    invalid = [
        "23/3/2026",
        "2/30/2026",
        "3/4/26",
        "003/4/2026",
        "3/4/2026 ",
        "2026-03-04",
        None,
    ]
    assert_column_mapping(
        spark, parsing.parse_month_first_date, valid | dict.fromkeys(invalid)
    )


def test_parses_integers(spark):
    valid = {
        "3200.0": 3200,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.00": -(2**63),
    }
    invalid = [str(2**63), "1800.5", "3,200", "+5", " 5", "5.", "1e3", "５", None]
    assert_column_mapping(
        spark, parsing.parse_whole_number, valid | dict.fromkeys(invalid)
    )


def test_parses_decimal_numbers(spark):
    invalid = [".5", "1e3", "1d", "Infinity", "NaN", "-24,6"]
    assert_column_mapping(
        spark, parsing.parse_number, {"-24.6": -24.6, "7": 7.0} | dict.fromkeys(invalid)
    )


def test_only_false_and_zero_parse_as_false(spark):
    false_cases = dict.fromkeys(["False", "fALSE", "0", "0.0", "-00.00"], False)
    true_cases = dict.fromkeys(
        ["True", "1", "2", "0.1", "F", "no", " false", "", "NA", None], True
    )
    assert_column_mapping(spark, parsing.parse_flag, false_cases | true_cases)


def test_elapsed_seconds_ignore_dst_and_round_down(spark):
    start = datetime(2026, 3, 8, 1, 30)
    floored = {7200: 7200, 3600.9: 3600, -0.5: -1}
    expected = {
        start + timedelta(seconds=offset): floored[offset] for offset in floored
    }
    start_col = clock.timestamp_ntz_literal(start)
    assert_column_mapping(
        spark,
        lambda time: clock.whole_seconds_between(start_col, time),
        expected,
        "timestamp_ntz",
    )


def test_time_slots_align_to_clock_boundaries(spark):
    def quarter_hour_of_day(time):
        return clock.time_slot(time, timedelta(minutes=15)) % 96

    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): 95,
        datetime(2026, 3, 8, 2, 15): 9,
    }
    assert_column_mapping(spark, quarter_hour_of_day, expected, "timestamp_ntz")


def test_position_validation_and_haversine_distance(spark):
    points = [
        (0.0, 0.0),
        (0.0, 1.0),
        (90.0, -180.0),
        (90.1, 0.5),
        (float("nan"), 1.0),
        (None, 1.0),
    ]
    lat, lon = col("lat"), col("lon")
    valid_df = frame(spark, "lat double, lon double", points).filter(
        geo.is_valid_position(lat, lon)
    )
    distances = rows(valid_df.select(geo.haversine_km(lat, lon, lit(0.0), lit(-179.0))))
    assert [km for (km,) in distances] == pytest.approx([10007.543, 20015.087])


def test_limits_count_code_points_and_are_inclusive(spark):
    records = [
        ("🚌" * 50, 2**31 - 1),
        ("x" * 50 + " ", -(2**31)),
        (None, 2**31),
        ("", -(2**31) - 1),
    ]
    df = frame(spark, "card_type string, tarif long", records)
    result_df = df.select(
        beyond_limit("card_type").alias("a"), beyond_limit("tarif").alias("b")
    )
    assert rows(result_df) == [
        (None, None),
        (None, -(2**31) - 1),
        (None, 2**31),
        (51, None),
    ]
