import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, transform

from hazecast.functions import clock, csv_fields, numbers
from hazecast.functions.errors import error_metrics
from tests.helpers import INF, NAN, make_df, collect_tuples


def apply_column_function(spark, data_type, column_fn, values):
    df = make_df(spark, f"i int, x {data_type}", enumerate(values))
    return [value for _, value in collect_tuples(df.select("i", column_fn(col("x"))))]


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamps = [
        "2024-01-01T06:00:00+01:00",
        "2024-01-01T06:00+01:00",
        "2024-01-01T01:30:00-03:30",
        "2024-01-01T06:00+0100",
        "2024-01-01T05:00:00.000Z",
        "2024-01-01T05:00Z",
        "2024-01-01T05:00",
        "2024-01-01 05:00:00",
    ]
    assert apply_column_function(spark, "string", clock.try_parse_utc, timestamps) == [
        5
    ] * len(timestamps)


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "x",
        "2024",
        "2024-01",
        "2024-01-01",
        "2023-02-29T00:00",
        "2024-01-01T25:00",
    ]
    assert apply_column_function(spark, "string", clock.try_parse_utc, texts) == [
        None
    ] * len(texts)


def test_floor_and_ceil_hour_use_utc_and_handle_pre_epoch_timestamps(spark):
    hours = [0, 0.99, 23.5, -500_000.25, None]
    assert apply_column_function(spark, "timestamp", clock.floor_hour, hours) == [
        0,
        0,
        23,
        -500_001,
        None,
    ]
    assert apply_column_function(spark, "timestamp", clock.ceil_hour, hours) == [
        0,
        1,
        24,
        -500_000,
        None,
    ]


def test_calendar_fields_use_utc_and_weeks_start_on_monday(spark):
    df = make_df(spark, "datetime timestamp", [(5.5,), (-0.5,), (None,)])
    df = df.withColumns(clock.calendar_fields())
    assert collect_tuples(
        df.select("*", clock.utc_date("datetime"), clock.utc_month("datetime"))
    ) == [
        (None,) * 6,
        (-0.5, 23, 6, 12, date(2023, 12, 31), "2023-12"),
        (5.5, 5, 0, 1, date(2024, 1, 1), "2024-01"),
    ]


def test_reading_is_late_only_after_deadline(spark):
    timestamps = [(0.5, 3), (0.5, 3.001), (1, 0), (None, 9)]
    df = make_df(spark, "datetime timestamp, received_at timestamp", timestamps)
    assert collect_tuples(df.where(clock.is_late())) == [(0.5, 3.001)]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1, "-.5": -0.5, " 2.5 ": 2.5, "1e3": 1000, "7.": 7}
    invalid = dict.fromkeys(
        ["", "NA", "NaN", "null", "N/A", "Infinity", "1e999", "1f", "0x1p3", None]
    )
    cases = valid | invalid
    assert apply_column_function(spark, "string", numbers.parse_number, cases) == list(
        cases.values()
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [NAN, INF, -INF, None, -999.0]
    assert apply_column_function(
        spark, "double", lambda _: numbers.finite("x"), values
    ) == [None] * 4 + [-999]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é\\\n'), min_size=2, max_size=5), min_size=1, max_size=20
    )
)
def test_csv_fields_round_trip(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    def parse_fields(record):
        return transform(csv_fields.split_fields(record), csv_fields.unquote)

    lines = list(map(to_csv_line, records))
    expected = [[field or None for field in record] for record in records]
    assert apply_column_function(spark, "string", parse_fields, lines) == expected
    assert not any(
        apply_column_function(spark, "string", csv_fields.ends_inside_quotes, lines)
    )


def test_only_leading_quote_opens_quoted_field(spark):
    cases = {'a,"b': True, '"a""': True, '"a",b': False, '5" pipe,b': False}
    cases['"' + 'x""' * 50_000] = True
    assert apply_column_function(
        spark, "string", csv_fields.ends_inside_quotes, cases
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("labels", "predictions", "expected"),
    [
        ([1, 2, 3, 6], [2, 2, 2, 4], (1.5, 1.224745, 1, 0.571429)),
        ([1, 2], [5, 6], (16, 4, 4, -63)),
        ([1, 1], [1, 1], (0, 0, 0, 1)),
        ([1, 1], [2, 1], (0.5, 0.707107, 0.5, 0)),
        ([1], [3], (4, 2, 2, None)),
        ([], [], (None,) * 4),
    ],
)
def test_error_metrics(spark, labels, predictions, expected):
    df = make_df(spark, "label double, prediction double", zip(labels, predictions))
    assert collect_tuples(df.agg(*error_metrics())) == [expected]


def test_error_metrics_match_mllib(spark):
    df = make_df(
        spark, "label double, prediction double", [(i % 7, i % 5) for i in range(50)]
    )
    for name, value in df.agg(*error_metrics()).first().asDict().items():
        assert value == pytest.approx(RegressionEvaluator(metricName=name).evaluate(df))
