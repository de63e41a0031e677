"""Tests that built-in queries match their reference SQL on synthetic edge-case tables."""

import random

import pytest

from hazecast.plans import features, merges, reports, sensors, series, streams, weather
from hazecast.session import configured
from hazecast.sources.tables import TABLE_SCHEMAS
from tests.compare import assert_same_rows, run_sql
from tests.helpers import INF, NAN, make_df

MICROSECOND_IN_HOURS = 1 / 3_600_000_000
UNSET_CLOCK_OFFSET_HOURS = -473_353.5
LOCATION_IDS = (-5, 0, 7, 2**62)
SENSOR_IDS = (-(2**63), -1, 0, 3, 2**63 - 1)

QUERIES = {
    series: ["trim_impact_report", "pollutant_hourly_series"],
    weather: ["weather_to_hourly", "weather_asof_join", "forecast_training_table"],
    features: ["site_feature_matrix", "pooled_feature_matrix", "reading_lag_features"],
    merges: ["upsert_readings", "backfill_late_readings"],
    reports: ["feed_quality_report", "sensor_outages", "pollution_rose"],
    sensors: ["screen_faulty_readings", "sensor_site_history"],
    streams: ["stream_sensor_hourly", "stream_spike_alerts"],
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(5)

    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    def maybe_replace_number(value):
        return maybe_replace(value, None, NAN, INF, -INF, -0.0, 0.0)

    def generate_hour():
        return rng.randrange(100) + maybe_replace(
            0, MICROSECOND_IN_HOURS, -MICROSECOND_IN_HOURS, 0.5
        )

    def generate_weather():
        direction = rng.choice([0, 90, 180, 270, 360, -10, 725, rng.uniform(0, 360)])
        values = (round(rng.gauss(5, 5), 1), rng.randint(40, 42), rng.random() * 9, 0)
        return map(maybe_replace_number, (*values, direction))

    def generate_reading():
        event_hour = generate_hour()
        return (
            maybe_replace(rng.choice(SENSOR_IDS), None),
            maybe_replace(rng.choice(LOCATION_IDS), None),
            maybe_replace(event_hour, None, UNSET_CLOCK_OFFSET_HOURS),
            maybe_replace("pm25", None, "", "no2", "PM25", "pm25 "),
            rng.choice([None, "µg/m³", "ug/m3"]),
            maybe_replace_number(
                maybe_replace(round(rng.gauss(30, 15), 1), 35, -999, 1e6)
            ),
            event_hour + rng.choice([0, -1, 2, 3, 3 + MICROSECOND_IN_HOURS, 500]),
        )

    issue_keys = {(site, generate_hour()) for site in LOCATION_IDS for _ in range(8)}
    tables = {
        "readings": [generate_reading() for _ in range(2000)],
        "site_weather": [
            (
                rng.choice(LOCATION_IDS),
                maybe_replace(generate_hour(), None),
                *generate_weather(),
            )
            for _ in range(800)
        ],
        "weather_forecasts": [
            (*issue_key, hour, *generate_weather())
            for issue_key in sorted(issue_keys)
            for hour in range(0, 100, 3)
        ],
    }
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in tables.items():
        rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
        make_df(spark, TABLE_SCHEMAS[name], rows_with_duplicates).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("module", "name"),
    [
        pytest.param(module, name, id=name)
        for module, names in QUERIES.items()
        for name in names
    ],
)
def test_query_matches_reference_sql(spark, odd_dir, module, name):
    expected = run_sql(getattr(module, f"{name.upper()}_SQL"), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(getattr(module, name)(spark, odd_dir), expected)


def test_query_leaves_session_config_unchanged(spark, odd_dir):
    with configured(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        original_conf = spark.conf.getAll
        features.chronological_split(spark, odd_dir)
        assert spark.conf.getAll == original_conf
