"""Tests that a batch of sparse late readings recomputes only the affected site-hours."""

from hazecast.operators.hourly import add_up_totals
from hazecast.operators.lookup import Lookup
from hazecast.operators.weather import SITE_HOUR_KEYS, aggregate_hourly_weather
from hazecast.sources.stored_table import MergedTable, layout_by_period
from tests.helpers import make_df, report, site_weather, collect_tuples

KEY_SCHEMA = "location_id bigint, datetime timestamp"
TOUCHED_KEYS = [(1, 0), (2, 5)]


def test_read_keys_does_not_merge_totals_of_other_sites_in_same_hours(spark, tmp_path):
    merge_input_counts = []

    def merge_totals(df):
        merge_input_counts.append(df.count())
        return add_up_totals(df)

    schema = f"{KEY_SCHEMA}, n_readings bigint, value_sum double"
    table = MergedTable(spark, str(tmp_path), schema, layout_by_period(), merge_totals)
    totals_df = make_df(
        spark, schema, [(site, hour, 1, 3) for site in (1, 2) for hour in range(6)]
    )
    for batch_id in range(2):
        table.append(totals_df, batch_id)
    keys_df, scan_scope = table.locate(make_df(spark, KEY_SCHEMA, TOUCHED_KEYS))
    result_df = table.read_keys(Lookup.of_stored(keys_df, SITE_HOUR_KEYS), scan_scope)
    assert collect_tuples(result_df) == [
        (1, 0, 2, 6),
        (2, 5, 2, 6),
    ] and merge_input_counts == [4]


def test_weather_is_averaged_only_for_affected_hours(spark, any_limits):
    reports = [
        report(site, hour, hour) for site in (1, 2) for hour in (0, 0.5, 0.5, 1, 5.5)
    ]
    key_lookup = Lookup.of(make_df(spark, KEY_SCHEMA, TOUCHED_KEYS), SITE_HOUR_KEYS)
    result_df = aggregate_hourly_weather(site_weather(spark, *reports), key_lookup)
    expected = [(1, 0, 2, 0.25), (2, 5, 1, 5.5)]
    assert (
        collect_tuples(result_df, *SITE_HOUR_KEYS, "n_reports", "temperature")
        == expected
    )
