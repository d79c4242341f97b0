import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tributary.operators import series
from tributary.plans import bikes


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "query, sql, columns",
    [
        (bikes.distinct_bike_trips, bikes.DISTINCT_BIKE_TRIPS_SQL, None),
        (bikes.station_name_variants, bikes.STATION_NAME_VARIANTS_SQL, ["station_id", "name", "n_names", "n_uses"]),
        (bikes.station_daily_trips, bikes.STATION_DAILY_TRIPS_SQL, ["trip_date", "start_station_id", "num_trips"]),
        (bikes.station_series_gap_fill, bikes.STATION_SERIES_GAP_FILL_SQL, ["start_station_id", "trip_date", "num_trips"]),
        (bikes.station_weekday_profile, bikes.STATION_WEEKDAY_PROFILE_SQL, ["start_station_id", "weekday", "n_days", "mean_trips"]),
        (bikes.station_ar1_fit, bikes.STATION_AR1_FIT_SQL, ["start_station_id", "c", "phi", "n_pairs", "sigma2"]),
        (bikes.station_ar1_forecast, bikes.STATION_AR1_FORECAST_SQL, ["start_station_id", "forecast_timestamp", "forecast_value"]),
        (bikes.station_ar1_forecast_interval, bikes.STATION_AR1_FORECAST_INTERVAL_SQL,
         ["start_station_id", "forecast_timestamp", "forecast_value", "lower_95", "upper_95"]),
        (bikes.parquet_load_replace_count, bikes.PARQUET_LOAD_REPLACE_COUNT_SQL, ["n_rows", "n_columns", "column_names"]),
    ],
    ids=lambda x: getattr(x, "__name__", None) or "",
)
def test_matches_checking_sql(spark, sf001, con, query, sql, columns):
    assert_same(query(spark, sf001), con, sql, columns)


def test_distinct_copies_sum_to_input(spark, sf001):
    out = bikes.distinct_bike_trips(spark, sf001)
    total = out.agg(F.sum("copies")).first()[0]
    assert total == bikes.trips(spark, sf001).count()


def test_range_end_is_inclusive_only_at_midnight(spark):
    rows = [
        (dt.datetime(2017, 1, 1, 0, 0, 0), 7),
        (dt.datetime(2017, 1, 1, 0, 0, 1), 7),
        (dt.datetime(2015, 12, 31, 23, 59, 59), 7),
        (dt.datetime(2016, 1, 1, 0, 0, 0), None),
    ]
    df = spark.createDataFrame(rows, "starttime timestamp, start_station_id long")
    out = series.daily_series_counts(df, "starttime", "start_station_id", bikes.TRAIN_FROM, bikes.TRAIN_TO).collect()
    got = sorted((r.trip_date, r.start_station_id, r.num_trips) for r in out)
    assert got == sorted([(dt.date(2017, 1, 1), 7, 1), (dt.date(2016, 1, 1), None, 1)], key=repr)


def test_gap_fill_and_ar1_edge_cases(spark):
    daily = spark.createDataFrame(
        [
            (1, dt.date(2016, 1, 1), 3), (1, dt.date(2016, 1, 4), 5),  # gap of two days
            (2, dt.date(2016, 1, 1), 9),  # a single point
            (3, dt.date(2016, 1, 1), 4), (3, dt.date(2016, 1, 2), 4), (3, dt.date(2016, 1, 3), 4),  # constant
        ],
        "k long, d date, v long",
    )
    filled = series.gap_fill(daily, "k", "d", "v")
    got = sorted((r.k, r.d.day, r.v) for r in filled.collect())
    assert got == [(1, 1, 3), (1, 2, 0), (1, 3, 0), (1, 4, 5), (2, 1, 9), (3, 1, 4), (3, 2, 4), (3, 3, 4)]
    fit = {r.k: r for r in series.ar1_fit(filled, "k", "d", "v").collect()}
    assert fit[2].phi is None and fit[2].c == 9 and fit[2].n_pairs == 0 and fit[2].sigma2 == 0
    assert fit[3].phi is None and fit[3].c == 4 and fit[3].sigma2 == 0
    # Series 1: pairs (3,0), (0,0), (0,5).
    assert fit[1].n_pairs == 3 and fit[1].phi is not None
    fc = series.ar1_forecast(series.ar1_fit(filled, "k", "d", "v"), filled, "k", "d", "v", 3).collect()
    by_key = {}
    for r in fc:
        by_key.setdefault(r.k, []).append((r.forecast_timestamp, r.forecast_value))
    assert [v for _, v in sorted(by_key[2])] == [9.0, 9.0, 9.0]
    f1 = fit[1]
    v, expected = 5.0, []
    for _ in range(3):
        v = f1.c + f1.phi * v
        expected.append(v)
    assert [round(x, 9) for _, x in sorted(by_key[1])] == [round(x, 9) for x in expected]
    assert sorted(by_key[1])[0][0] == dt.datetime(2016, 1, 5)


def test_us_holiday_rules_2016():
    got = dict((name, d) for name, d in series.us_holiday_dates(2016, 2016))
    assert got["Martin Luther King Jr. Day"] == dt.date(2016, 1, 18)
    assert got["Memorial Day"] == dt.date(2016, 5, 30)
    assert got["Thanksgiving Day"] == dt.date(2016, 11, 24)
    assert got["Christmas Day"] == dt.date(2016, 12, 26)
    assert got["Columbus Day"] == dt.date(2016, 10, 10)
    assert len(got) == 10


def test_duration_quantiles_within_rank_error(spark, sf001):
    out = bikes.station_trip_duration_quantiles(spark, sf001)
    t = bikes.trips(spark, sf001).where("start_station_id is not null and tripduration is not null")
    exact = t.groupBy("start_station_id").agg(F.sort_array(F.collect_list("tripduration")).alias("xs"))
    for r in out.join(exact, "start_station_id").collect():
        n = len(r.xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            import math

            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(r.xs) if x == v]
            assert any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions), (r.start_station_id, q, v)


def test_ar1_interval_widens_and_brackets_the_forecast(spark, sf001):
    rows = bikes.station_ar1_forecast_interval(spark, sf001).collect()
    by_key = {}
    for r in rows:
        assert r.lower_95 <= r.forecast_value <= r.upper_95
        by_key.setdefault(r.start_station_id, []).append((r.forecast_timestamp, r.upper_95 - r.lower_95))
    for widths in by_key.values():
        w = [x for _, x in sorted(widths)]
        assert all(b >= a - 1e-9 for a, b in zip(w, w[1:]))
