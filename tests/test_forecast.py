import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tributary.operators import arima, series
from tributary.operators.model_store import ModelStore
from tributary.plans import bikes
from tributary.session import run_dir


def test_order_search_recovers_seeded_ar1():
    rng = np.random.default_rng(7)
    x = np.zeros(600)
    for t in range(1, 600):
        x[t] = 0.7 * x[t - 1] + rng.normal()
    m = arima.fit_one(x + 5.0)
    assert m["status"] == "arima" and m["d"] == 0
    assert m["p"] >= 1 and abs(m["ar"][0] - 0.7) < 0.15
    assert abs(m["variance"] - 1.0) < 0.2


def test_short_and_constant_series_fall_back_to_mean():
    assert arima.fit_one(np.array([4.0] * 50))["status"] == "mean"
    m = arima.fit_one(np.array([3.0]))
    assert m["status"] == "mean" and m["const"] == 3.0
    assert arima.fit_one(np.array([1.0, 2.0, 3.0]))["status"] == "mean"


def _synthetic(spark):
    """Daily counts for five keys: weekly pattern with a holiday dip, seeded AR(1), gaps, constant, one point."""
    rng = np.random.default_rng(3)
    rows = []
    start = dt.date(2016, 1, 1)
    for i in range(366):
        d = start + dt.timedelta(days=i)
        weekly = 20 + (10 if d.weekday() < 5 else 0)
        dip = -15 if d in (dt.date(2016, 1, 1), dt.date(2016, 5, 30), dt.date(2016, 7, 4), dt.date(2016, 9, 5)) else 0
        rows.append((1, d, int(max(0, weekly + dip + rng.normal(0, 1)))))
    x = 10.0
    for i in range(200):
        x = 3 + 0.7 * x + rng.normal()
        rows.append((2, start + dt.timedelta(days=i), int(round(x))))
    rows += [(3, start + dt.timedelta(days=i), 4) for i in range(0, 90, 3)]  # gaps of two days
    rows += [(4, start + dt.timedelta(days=i), 6) for i in range(120)]
    rows += [(5, dt.date(2016, 3, 1), 9)]
    return spark.createDataFrame(rows, "k long, d date, v long")


def test_forecasts_are_finite_and_carry_the_week(spark):
    daily = _synthetic(spark)
    s = series.gap_fill(daily, "k", "d", "v")
    holidays = series.holiday_calendar(spark, 2016, 2017)
    prepared = arima.prepare_residuals(s, holidays, "k", "d", "v")
    models = arima.fit_models(prepared)
    effects = arima.holiday_effect_table(prepared, holidays)
    eff = {r.holiday: r.effect for r in effects.where("key = 1").collect()}
    assert eff["Memorial Day"] < -10 and eff["Independence Day"] < -10
    fc = arima.forecast(models, holidays, effects, 30).collect()
    by_key = {}
    for r in fc:
        by_key.setdefault(r.key, []).append(r)
    assert sorted(by_key) == [1, 2, 3, 4, 5]
    for k, rows in by_key.items():
        assert sorted(r.h for r in rows) == list(range(1, 31))
        assert all(math.isfinite(r.forecast_value) for r in rows)
    assert all(abs(r.forecast_value - 6) < 1e-9 for r in by_key[4])
    assert all(r.forecast_value == 9 for r in by_key[5])
    weekday = [r.forecast_value for r in by_key[1] if r.date.weekday() < 5 and r.date != dt.date(2017, 1, 2)]
    weekend = [r.forecast_value for r in by_key[1] if r.date.weekday() >= 5]
    assert np.mean(weekday) - np.mean(weekend) > 7
    # New Year's Day 2017 is observed on Monday 2 January: it carries the holiday's effect.
    ny = [r.forecast_value for r in by_key[1] if r.date == dt.date(2017, 1, 2)][0]
    assert ny < np.mean(weekday)


def test_forecast_jobs_on_tables(spark, sf001):
    s = bikes.station_series_gap_fill(spark, sf001)
    ranges = {r.start_station_id: (r.lo, r.n) for r in s.groupBy("start_station_id").agg(F.max("trip_date").alias("lo"), F.count("*").alias("n")).collect()}
    ev = {r.start_station_id: r for r in bikes.station_forecast_evaluate(spark, sf001).collect()}
    assert set(ev) == set(ranges)
    for k, r in ev.items():
        assert r.n_obs == ranges[k][1] and r.variance >= 0 and min(r.p, r.d, r.q) >= 0
        assert all(math.isfinite(x) for x in (r.variance, r.log_likelihood, r.aic))
    summary = bikes.forecast_range_summary(spark, sf001).first()
    assert summary.n_rows == 30 * len(ranges)
    assert summary.min_forecast_timestamp.date() == min(v[0] for v in ranges.values()) + dt.timedelta(days=1)
    assert summary.max_forecast_timestamp.date() == max(v[0] for v in ranges.values()) + dt.timedelta(days=30)
    one = next(iter(ranges))
    chosen = bikes.station_forecast_30d(spark, sf001, station_ids=[one]).collect()
    assert {r.start_station_id for r in chosen} == {one} and len(chosen) == 30
    assert [r.forecast_timestamp for r in chosen] == sorted(r.forecast_timestamp for r in chosen)
    bt = bikes.forecast_backtest_vs_naive(spark, sf001).collect()
    eligible = {k for k, v in ranges.items() if v[1] >= 60}
    assert {r.start_station_id for r in bt} == eligible
    for r in bt:
        assert r.n_train == ranges[r.start_station_id][1] - 30
        assert math.isfinite(r.mae_model) and math.isfinite(r.mae_naive)


def test_saving_a_model_replaces_it_but_keeps_earlier_results(spark):
    store = ModelStore(spark, run_dir(spark, "store"))
    assert store.versions("demand").count() == 0 and store.find("demand", "a") is None
    with pytest.raises(LookupError):
        store.load("demand")
    table = lambda n: spark.range(n).withColumnRenamed("id", "key")
    assert store.save("demand", table(3), "a") == 1
    earlier = store.load("demand")
    assert store.save("demand", table(5), "b") == 2
    assert store.load("demand").count() == 5 and earlier.count() == 3
    assert store.load("demand", 1).count() == 3 and store.find("demand", "a").count() == 3
    # Files of a save that never finished are not a version.
    table(9).write.parquet(f"{store._root}/demand/3-unfinished")
    assert store.load("demand").count() == 5


def _model(ar=(), ma=(), d=0, variance=1.0):
    return dict(p=len(ar), q=len(ma), d=d, const=0.0, ar=list(ar), ma=list(ma), z_tail=[0.0] * 3, e_tail=[0.0] * 2, last_r=0.0, variance=variance)


@pytest.mark.parametrize(("ar", "ma", "d"), [((0.6,), (), 0), ((), (0.5, -0.3), 0), ((0.5, 0.2), (0.4,), 0), ((0.4,), (0.3,), 1), ((), (), 1)])
def test_standard_errors_equal_the_spread_of_simulated_paths(ar, ma, d):
    rng = np.random.default_rng(11)
    horizon, paths = 12, 40_000
    shocks = np.concatenate([np.zeros((3, paths)), 2 * rng.normal(size=(horizon, paths))])
    z = np.zeros_like(shocks)
    for t in range(3, len(z)):
        z[t] = shocks[t] + sum(a * z[t - 1 - i] for i, a in enumerate(ar)) + sum(b * shocks[t - 1 - j] for j, b in enumerate(ma))
    values = z[3:].cumsum(0) if d else z[3:]
    errors = arima.standard_errors(_model(ar, ma, d, variance=4.0), horizon)
    assert np.allclose(errors, values.std(1), rtol=0.03)
    assert (np.diff(errors) >= 0).all()


def test_evaluating_and_forecasting_never_fit_again(spark, sf0001, monkeypatch):
    fitted = bikes.station_forecast_fit(spark, sf0001)
    stations = {r[0] for r in fitted.select("start_station_id").collect()}
    monkeypatch.setattr(arima, "fit_models", lambda *_: pytest.fail("fitted again"))
    assert bikes.station_forecast_evaluate(spark, sf0001).count() == len(stations)
    assert bikes.forecast_range_summary(spark, sf0001).first().n_rows == 30 * len(stations)
    assert bikes.station_forecast_monitor(spark, sf0001).count() == 30 * len(stations)


def test_other_trips_need_other_models(spark):
    day = dt.datetime(2016, 3, 1, 12, tzinfo=dt.timezone.utc)
    folder = run_dir(spark, "trips")
    write = lambda days: spark.createDataFrame([(7, day + dt.timedelta(days=i)) for i in range(days)], "start_station_id long, starttime timestamp").write.mode(
        "append"
    ).parquet(f"{folder}/bike_trips.parquet")
    write(30)
    assert bikes.station_forecast_evaluate(spark, folder).first().n_obs == 30
    write(45)
    assert bikes.station_forecast_evaluate(spark, folder).first().n_obs == 45


def test_intervals_surround_the_forecasts(spark, sf0001):
    rows = bikes.station_forecast_interval(spark, sf0001).orderBy("start_station_id", "forecast_timestamp").collect()
    points = {(r.start_station_id, r.forecast_timestamp): r.forecast_value for r in bikes.station_forecast_30d(spark, sf0001).collect()}
    assert len(rows) == len(points)
    for r, following in zip(rows, [*rows[1:], None], strict=True):
        assert points[r.start_station_id, r.forecast_timestamp] == r.forecast_value and math.isfinite(r.forecast_value)
        assert math.isclose(r.upper - r.forecast_value, 1.959964 * r.standard_error, abs_tol=1e-9)
        assert math.isclose(r.forecast_value - r.lower, 1.959964 * r.standard_error, abs_tol=1e-9)
        assert r.standard_error >= 0
        if following and following.start_station_id == r.start_station_id:
            assert following.standard_error >= r.standard_error
    wide, narrow = (bikes.station_forecast_interval(spark, sf0001, confidence=c).agg(F.avg(F.col("upper") - F.col("lower"))).first()[0] for c in (0.99, 0.5))
    assert wide > narrow


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_monitor_counts_the_trips_that_followed(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = bikes.station_forecast_monitor(spark, folder)
    assert_same(found.select("start_station_id", "trip_date", "actual_trips"), duck(folder), bikes.STATION_TRIPS_AFTER_SERIES_SQL)
    for r in found.collect():
        outside = None if r.actual_trips is None else not r.lower <= r.actual_trips <= r.upper
        assert r.is_outside == outside and r.lower <= r.forecast_value <= r.upper
