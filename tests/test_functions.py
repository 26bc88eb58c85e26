"""Test column expressions on edge cases."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import array, col

from parcelclock.functions import flags, promises, text, times
from tests.support.tables import parse_time, make_df


def assert_expression_results(spark, schema, expression, expected: dict):
    """Assert that the expression maps each input key (a scalar or tuple) to its expected value."""
    rows = [key if isinstance(key, tuple) else (key,) for key in expected]
    results = make_df(spark, schema, rows).select(expression).collect()
    assert dict(zip(expected, (result[0] for result in results))) == expected


TIME_SPAN_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    # These strings are intentionally malformed.
    invalid_inputs = [
        "",
        "NULL",
        "2024-06-01",
        "2024-02-30 10:00:00",
        "2024-06-01T10:00:00",
        None,
    ]
    invalid_inputs += [
        "2024-06-01 10:00:00Z",
        "2024-06-01 10:00:00\n",
        "2024-06-01 10:00:00.1234567",
    ]
    valid_inputs = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00.5",
        "1969-12-31 23:59:59.000001",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        value: parse_time(value) for value in valid_inputs
    }
    assert_expression_results(spark, "a string", times.parse_timestamp("a"), expected)


def test_utc_evening_converts_to_next_local_day(spark):
    expected = {
        "2024-06-01 20:00:00.25": parse_time("2024-06-02 01:30:00.25"),
        "late": None,
    }
    assert_expression_results(
        spark, "a string", times.parse_utc_as_local("a"), expected
    )


def test_minutes_between_truncates_both_timestamps_to_seconds(spark):
    expected = {
        (parse_time("2024-06-01 10:00:00.9"), parse_time("2024-06-01 10:01:30.1")): 1.5,
        (parse_time("2024-06-01 10:01"), parse_time("2024-06-01 10:00")): -1.0,
        (parse_time("1969-12-31 23:59:30.5"), parse_time("1970-01-01 00:00")): 0.5,
        (parse_time("2024-03-10 01:00"), parse_time("2024-03-10 04:00")): 180.0,
        (parse_time("2024-06-01 10:00"), None): None,
    }
    assert_expression_results(
        spark, TIME_SPAN_SCHEMA, times.minutes_between("a", "b"), expected
    )


def test_long_interval_across_midnight_excludes_one_night(spark):
    evening = parse_time("2024-06-01 21:00")
    expected = {
        (evening, parse_time("2024-06-02 07:00")): 600.0,
        (evening, parse_time("2024-06-02 07:01")): 1.0,
        (evening, parse_time("2024-06-04 21:00")): 3 * 1440 - 600.0,
        (parse_time("2024-06-01 08:00"), evening): 780.0,
        (evening, evening): None,
        (evening, parse_time("2024-06-01 20:00")): None,
    }
    assert_expression_results(
        spark, TIME_SPAN_SCHEMA, times.minutes_excluding_one_night("a", "b"), expected
    )


def test_working_minutes_match_brute_force_count(spark):
    def count_working_minutes(start, minutes):
        return sum(
            8 <= (start + timedelta(minutes=n)).hour < 22 for n in range(minutes)
        )

    start_times = [
        parse_time(f"{day} {time}")
        for day in ("2024-03-09", "1969-12-30")
        for time in ("00:00", "07:59", "08:00", "15:10", "22:00", "23:30")
    ]
    expected = {
        (start, start + timedelta(minutes=minutes)): count_working_minutes(
            start, minutes
        )
        for start in start_times
        for minutes in (1, 30, 600, 1440, 5000)
    }
    assert_expression_results(
        spark,
        TIME_SPAN_SCHEMA,
        times.working_minutes("a", "b"),
        expected | {(start_times[0], None): None},
    )


def test_elapsed_minutes_for_work_include_non_working_hours(spark):
    expected = {
        (parse_time("2024-06-01 10:00"), 60): 60.0,
        (parse_time("2024-06-01 21:00"), 60): 60.0,
        (parse_time("2024-06-01 21:00"), 61): 661.0,
        (parse_time("2024-06-01 23:00"), 30): 570.0,
        (parse_time("2024-06-01 06:00"), 900): 120 + 900 + 600.0,
    }
    assert_expression_results(
        spark,
        "a timestamp_ntz, b int",
        times.elapsed_minutes_for_work("a", "b"),
        expected,
    )


def test_hour_and_week_start_ignore_session_time_zone(spark):
    dst_gap_time = parse_time("2024-03-10 02:59:59.9")
    pre_epoch_time = parse_time("1969-12-31 23:30")
    expected_hours = {
        dst_gap_time: parse_time("2024-03-10 02:00"),
        pre_epoch_time: parse_time("1969-12-31 23:00"),
        None: None,
    }
    assert_expression_results(
        spark, "a timestamp_ntz", times.hour_start("a"), expected_hours
    )
    expected_weeks = {
        dst_gap_time: date(2024, 3, 4),
        parse_time("2024-03-11"): date(2024, 3, 11),
    }
    assert_expression_results(
        spark, "a timestamp_ntz", times.week_start("a"), expected_weeks
    )


def test_promise_in_hour_zero_maps_to_end_of_day(spark):
    estimate = parse_time("2024-06-03 15:00")
    expected = {
        (parse_time("2024-06-01 00:10"), estimate): parse_time("2024-06-01 23:59:59"),
        (parse_time("2024-06-01 01:00"), estimate): parse_time("2024-06-01 01:00"),
        (None, None): None,
    }
    assert_expression_results(
        spark,
        TIME_SPAN_SCHEMA,
        promises.end_of_day_deadline("a"),
        expected | {(None, estimate): None},
    )
    expected_with_fallback = expected | {
        (None, estimate): parse_time("2024-06-03 23:59:59")
    }
    assert_expression_results(
        spark,
        TIME_SPAN_SCHEMA,
        promises.end_of_day_deadline("a", fallback="b"),
        expected_with_fallback,
    )


def test_adherence_and_breach_flags_are_zero_for_null_timestamps(spark):
    deadline = parse_time("2024-06-01 12:00")
    expected = {
        (deadline, deadline): [1, 0],
        (deadline, deadline + timedelta(microseconds=1)): [0, 1],
        (deadline, None): [0, 0],
        (None, deadline): [0, 0],
    }
    flags_expr = array(
        promises.adherence_flag("a", "b"), promises.breach_flag("a", "b")
    )
    assert_expression_results(spark, TIME_SPAN_SCHEMA, flags_expr, expected)


def test_membership_checks_never_return_null(spark):
    assert_expression_results(
        spark, "a int", flags.null_safe_isin("a", [1]), {1: True, 2: False, None: False}
    )
    assert_expression_results(
        spark, "a int", flags.null_safe_isin("a", [None]), {1: False, None: True}
    )
    assert_expression_results(
        spark,
        "a int",
        flags.null_safe_not_in("a", [1]),
        {1: False, 2: True, None: True},
    )


def test_first_matching_label_uses_first_true_condition(spark):
    label_expr = flags.first_matching_label(
        {"high": col("a") > 5, "some": col("a") > 0}, "none"
    )
    assert_expression_results(
        spark, "a int", label_expr, {9: "high", 1: "some", 0: "none", None: "none"}
    )


def test_last_token_is_not_trimmed(spark):
    expected = {
        "for order 7": "7",
        "order 7 ": "",
        "order\t7.": "order\t7.",
        "7": "7",
        None: None,
    }
    assert_expression_results(spark, "a string", text.last_token("a"), expected)


def test_amount_parsing_truncates_toward_zero_and_returns_null_for_invalid_input(spark):
    invalid_cases = dict.fromkeys(
        ["", "NA", "Rs 50", "25.", ".5", "1e2", " 25", "٢٥", "3000000000"]
    )
    int_cases = {"25.9": 25, "-25.9": -25, "+007": 7}
    assert_expression_results(
        spark, "a string", text.parse_int_amount("a"), invalid_cases | int_cases
    )
    decimal_cases = {
        "25.999": Decimal("25.99"),
        "-0.019": Decimal("-0.01"),
        "100000000": None,
    }
    assert_expression_results(
        spark, "a string", text.parse_decimal_amount("a"), invalid_cases | decimal_cases
    )
