"""Bike-rental jobs: cleaning the trip export and the per-station demand series.

The forecast trains on daily trips per start station over 2016 (the training range
ends on a date, so of its last day only trips at exactly midnight count).
"""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import arima, relational, series
from tributary.operators.model_store import ModelStore
from tributary.session import prepare, run_dir, ship_package
from tributary.sinks.tables import drop_table, table_replace
from tributary.sources.files import files_signature, read_table, table_path
from tributary.sources.sql import stored_sql_query

TRAIN_FROM = "2016-01-01 00:00:00"
TRAIN_TO = "2017-01-01 00:00:00"
KEY = "start_station_id"
DATE = "trip_date"
VALUE = "num_trips"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "bike_trips")


def distinct_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated trip rows collapsed to one, with the number of copies."""
    return relational.distinct_with_counts(trips(spark, data_dir), "copies")


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station list: each id's most used name, its number of spellings and of uses.

    Start and end stations count alike. Names are counted per (id, name) first, so the
    busiest station shrinks to its few spellings before the per-id step.
    """
    t = trips(spark, data_dir)
    pairs = t.select(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("name")).unionByName(
        t.select(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("name"))
    )
    per_name = pairs.where(F.col("station_id").isNotNull()).groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("uses"))
    # Most uses first, then the least name: the minimum of (-uses, name) over non-null names.
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("uses")).alias("neg"), F.col("name").alias("name"))))
    return per_name.groupBy("station_id").agg(
        best["name"].alias("name"),
        F.count("name").alias("n_names"),
        F.sum("uses").cast("bigint").alias("n_uses"),
    )


def station_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip counts per start station over the training range."""
    return series.daily_series_counts(trips(spark, data_dir), "starttime", KEY, TRAIN_FROM, TRAIN_TO, DATE, VALUE)


def station_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily series per station: zero trips on days without any."""
    daily = station_daily_trips(spark, data_dir)
    return series.gap_fill(daily, KEY, DATE, VALUE).select(KEY, DATE, VALUE)


def station_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily trips per station and ISO weekday (1 = Monday)."""
    return series.weekday_profile(station_series_gap_fill(spark, data_dir), KEY, DATE, VALUE)


def _holidays(spark: SparkSession) -> DataFrame:
    """US federal holidays from the training range's first year to the year after it
    ends, so forecasts past the range see their holidays too."""
    lo = int(TRAIN_FROM[:4])
    hi = int(TRAIN_TO[:4]) + 1
    return series.holiday_calendar(spark, lo, hi, "US")


def station_holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of each US federal holiday on each station's daily trips."""
    s = station_series_gap_fill(spark, data_dir)
    return series.holiday_effects(s, _holidays(spark), KEY, DATE, VALUE)


def station_ar1_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1) least-squares fit per station on the gap-filled series."""
    return series.ar1_fit(station_series_gap_fill(spark, data_dir), KEY, DATE, VALUE)


def station_ar1_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """30-day AR(1) forecasts per station, from its last observed day."""
    s = station_series_gap_fill(spark, data_dir)
    fit = series.ar1_fit(s, KEY, DATE, VALUE)
    return series.ar1_forecast(fit, s, KEY, DATE, VALUE, horizon)


def station_ar1_forecast_interval(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """30-day AR(1) forecasts per station with 95% prediction intervals."""
    s = station_series_gap_fill(spark, data_dir)
    fit = series.ar1_fit(s, KEY, DATE, VALUE)
    return series.ar1_forecast_interval(fit, s, KEY, DATE, VALUE, horizon)


MODEL_NAME = "station_demand_model"
HORIZON = 30


def _fit(spark: SparkSession, s: DataFrame) -> DataFrame:
    """One model per key of a gap-filled series, with the holiday effects its forecasts need."""
    ship_package(spark)
    holidays = _holidays(spark)
    prepared = arima.prepare_residuals(s, holidays, KEY, DATE, VALUE)
    return arima.with_holiday_effects(arima.fit_models(prepared), arima.holiday_effect_table(prepared, holidays))


def _fit_and_store(spark: SparkSession, data_dir: str, trained_on: str) -> DataFrame:
    store = ModelStore(spark)
    version = store.save(MODEL_NAME, _fit(spark, station_series_gap_fill(spark, data_dir)), trained_on)
    return store.load(MODEL_NAME, version)


def _stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models fitted to the present trips; they are fitted and stored first if there are none."""
    ship_package(prepare(spark))
    signature = files_signature(spark, table_path(data_dir, "bike_trips"))
    found = ModelStore(spark).find(MODEL_NAME, signature)
    return _fit_and_store(spark, data_dir, signature) if found is None else found


def station_forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one automatically chosen seasonal ARIMA model per station, with US holidays.

    The models are stored by name in the shared folder and replace any earlier ones.
    """
    signature = files_signature(prepare(spark), table_path(data_dir, "bike_trips"))
    return _fit_and_store(spark, data_dir, signature).withColumnRenamed("key", KEY)


def station_forecast_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostics of the stored model of each station: orders, observations, variance, log likelihood, AIC."""
    return _stored_models(spark, data_dir).select(
        F.col("key").alias(KEY), "p", "d", "q", "n_obs", "variance", "log_likelihood", "aic"
    )


def station_forecast_interval(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON, confidence: float = 0.95, station_ids: list[int] | None = None
) -> DataFrame:
    """Daily trip forecasts from the stored models, with standard errors and prediction intervals.

    Forecasts cover the ``horizon`` days after each station's series ends, for all stations
    or those of ``station_ids``.
    """
    models = _stored_models(spark, data_dir)
    if station_ids is not None:
        models = models.where(F.col("key").isin(list(station_ids)))
    found = arima.forecast(models, _holidays(spark), horizon=horizon)
    margin = round(NormalDist().inv_cdf(0.5 + confidence / 2), 6) * F.col("standard_error")
    return found.select(
        F.col("key").alias(KEY),
        F.col("date").cast("timestamp").alias("forecast_timestamp"),
        "forecast_value",
        "standard_error",
        (F.col("forecast_value") - margin).alias("lower"),
        (F.col("forecast_value") + margin).alias("upper"),
    )


def station_forecast_30d(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON, station_ids: list[int] | None = None
) -> DataFrame:
    """Daily trip forecasts for the ``horizon`` days after each station's series ends, in order."""
    found = station_forecast_interval(spark, data_dir, horizon, station_ids=station_ids)
    return found.select(KEY, "forecast_timestamp", "forecast_value").orderBy(KEY, "forecast_timestamp")


def station_forecast_monitor(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The stored models' forecasts next to the trips that really followed.

    ``is_outside`` marks days whose trips left the 95% prediction interval; it is null, like
    ``actual_trips``, for days after the last trip of the table. Only the trips of the
    forecast days are read in full.
    """
    forecasts = station_forecast_interval(spark, data_dir, horizon).withColumn(DATE, F.to_date("forecast_timestamp"))
    t = trips(spark, data_dir)
    first, last = forecasts.agg(F.min(DATE), F.max(DATE)).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    until = t.agg(F.to_date(F.max("starttime"))).first()[0]
    days = (F.col("starttime") >= F.lit(first).cast("timestamp")) & (F.col("starttime") < F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
    counts = t.where(days).groupBy(KEY, F.to_date("starttime").alias(DATE)).agg(F.count(F.lit(1)).alias("n"))
    known = F.col(DATE) <= F.lit(until).cast("date")
    return (
        forecasts.join(counts, [KEY, DATE], "left")
        .withColumn("actual_trips", F.when(known, F.coalesce("n", F.lit(0))))
        .select(
            KEY, DATE, "forecast_value", "lower", "upper", "actual_trips",
            ((F.col("actual_trips") < F.col("lower")) | (F.col("actual_trips") > F.col("upper"))).alias("is_outside"),
        )
    )


def forecast_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest forecast day and the number of forecast rows."""
    fc = station_forecast_30d(spark, data_dir)
    return fc.agg(
        F.min("forecast_timestamp").alias("min_forecast_timestamp"),
        F.max("forecast_timestamp").alias("max_forecast_timestamp"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def forecast_backtest_vs_naive(
    spark: SparkSession, data_dir: str, holdout: int = HORIZON, min_dates: int = 60
) -> DataFrame:
    """Hold out each station's last 30 days, fit on the rest, and compare the model's
    mean absolute error with repeating the last training value."""
    spark = prepare(spark)
    split = arima.split_holdout(station_series_gap_fill(spark, data_dir), KEY, DATE, holdout, min_dates)
    train = split.where(~F.col("_holdout")).select(KEY, DATE, VALUE)
    test = split.where(F.col("_holdout")).select(F.col(KEY).alias("key"), F.col(DATE).alias("date"), F.col(VALUE).alias("actual"))
    fc = arima.forecast(_fit(spark, train), _holidays(spark), horizon=holdout)
    last = train.groupBy(KEY).agg(F.max_by(VALUE, DATE).alias("last_value"), F.count(F.lit(1)).alias("n_train"))
    scored = test.join(fc, ["key", "date"]).join(last.withColumnRenamed(KEY, "key"), "key")
    return scored.groupBy("key").agg(
        F.first("n_train").alias("n_train"),
        F.avg(F.abs(F.col("actual") - F.col("forecast_value"))).alias("mae_model"),
        F.avg(F.abs(F.col("actual") - F.col("last_value"))).cast("double").alias("mae_naive"),
    ).select(F.col("key").alias(KEY), F.col("n_train").cast("bigint").alias("n_train"), "mae_model", "mae_naive")


def station_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per start station.

    ``percentile_approx`` keeps a mergeable sketch per group, so the station holding a
    tenth of all trips is summarised on every map task before the shuffle. Accuracy
    1000 bounds the rank error by n/1000.
    """
    t = trips(spark, data_dir).where(F.col(KEY).isNotNull() & F.col("tripduration").isNotNull())
    q = F.percentile_approx("tripduration", [0.5, 0.9], 1000)
    return t.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        KEY, "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def parquet_load_replace_count(spark: SparkSession, data_dir: str, table: str = "bike_trips_loaded") -> DataFrame:
    """Load the trip Parquet file into a named table (replacing it), report its shape, drop it.

    The shape row is materialised before the drop, as the load check prints it.
    """
    spark = prepare(spark)
    loaded = table_replace(spark.read.parquet(table_path(data_dir, "bike_trips")), run_dir(spark, "table"), table)
    shape = relational.table_shape(loaded)
    rows = shape.collect()
    drop_table(spark, table)
    return spark.createDataFrame(rows, "n_rows bigint, n_columns int, column_names array<string>")


# Spark SQL over ``bike_trips``: each station's departures, arrivals and net flow by day.
STATION_FLOW_REPORT = """
WITH moves AS (
    SELECT to_date(starttime) AS flow_date, start_station_id AS station_id, 1 AS departed, 0 AS arrived
    FROM bike_trips WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT to_date(stoptime), end_station_id, 0, 1
    FROM bike_trips WHERE end_station_id IS NOT NULL AND stoptime IS NOT NULL
)
SELECT flow_date, station_id, sum(departed) AS departures, sum(arrived) AS arrivals, sum(arrived) - sum(departed) AS net_flow
FROM moves
GROUP BY flow_date, station_id
"""


def trips_report(spark: SparkSession, data_dir: str, text_object: str) -> DataFrame:
    """The result of the SQL text stored at ``text_object``, such as ``STATION_FLOW_REPORT``, over ``bike_trips``."""
    return stored_sql_query(spark, text_object, {"bike_trips": trips(spark, data_dir)})


# Checking SQL (DuckDB, tables registered as views under their names) for the
# queries whose result is fully determined; the tests compare each query with it.

DISTINCT_BIKE_TRIPS_SQL = """
SELECT *, count(*) AS copies FROM bike_trips GROUP BY ALL
"""

STATION_NAME_VARIANTS_SQL = """
WITH pairs AS (
    SELECT start_station_id AS station_id, start_station_name AS name FROM bike_trips
    UNION ALL
    SELECT end_station_id, end_station_name FROM bike_trips
), uses AS (
    SELECT station_id, name, count(*) AS uses FROM pairs WHERE station_id IS NOT NULL GROUP BY ALL
)
SELECT station_id,
       first(name ORDER BY uses DESC, name) FILTER (WHERE name IS NOT NULL) AS name,
       count(name) AS n_names,
       sum(uses)::BIGINT AS n_uses
FROM uses GROUP BY station_id
"""

STATION_DAILY_TRIPS_SQL = """
SELECT CAST(timezone('UTC', starttime) AS DATE) AS trip_date, start_station_id, count(*) AS num_trips
FROM bike_trips
WHERE starttime BETWEEN TIMESTAMPTZ '2016-01-01 00:00:00+00' AND TIMESTAMPTZ '2017-01-01 00:00:00+00'
GROUP BY ALL
"""

STATION_SERIES_GAP_FILL_SQL = f"""
WITH daily AS ({STATION_DAILY_TRIPS_SQL}),
ranges AS (
    SELECT start_station_id, min(trip_date) AS lo, max(trip_date) AS hi
    FROM daily WHERE start_station_id IS NOT NULL GROUP BY 1
),
calendar AS (
    SELECT start_station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS trip_date
    FROM ranges
)
SELECT c.start_station_id, c.trip_date, coalesce(d.num_trips, 0)::BIGINT AS num_trips
FROM calendar c LEFT JOIN daily d USING (start_station_id, trip_date)
"""

STATION_WEEKDAY_PROFILE_SQL = f"""
WITH s AS ({STATION_SERIES_GAP_FILL_SQL})
SELECT start_station_id, CAST(isodow(trip_date) AS INTEGER) AS weekday,
       count(*) AS n_days, avg(num_trips)::DOUBLE AS mean_trips
FROM s GROUP BY ALL
"""

STATION_AR1_FIT_SQL = f"""
WITH s AS ({STATION_SERIES_GAP_FILL_SQL}),
p AS (
    SELECT start_station_id, num_trips::DOUBLE AS y,
           (lag(num_trips) OVER (PARTITION BY start_station_id ORDER BY trip_date))::DOUBLE AS x
    FROM s
),
st AS (
    SELECT start_station_id,
           count(x) AS n_pairs,
           var_pop(x) FILTER (WHERE x IS NOT NULL) AS vx,
           covar_pop(x, y) FILTER (WHERE x IS NOT NULL) AS cxy,
           var_pop(y) FILTER (WHERE x IS NOT NULL) AS vy,
           avg(x) FILTER (WHERE x IS NOT NULL) AS mx,
           avg(y) FILTER (WHERE x IS NOT NULL) AS my,
           avg(y) AS mean_all,
           var_pop(y) AS var_all
    FROM p GROUP BY 1
)
SELECT start_station_id,
       CASE WHEN n_pairs >= 2 AND vx > 0 THEN my - (cxy / vx) * mx ELSE mean_all END AS c,
       CASE WHEN n_pairs >= 2 AND vx > 0 THEN cxy / vx END AS phi,
       n_pairs::BIGINT AS n_pairs,
       CASE WHEN n_pairs >= 2 AND vx > 0 THEN greatest(vy - cxy * cxy / vx, 0.0) ELSE var_all END AS sigma2
FROM st
"""

STATION_AR1_FORECAST_SQL = f"""
WITH RECURSIVE s AS ({STATION_SERIES_GAP_FILL_SQL}),
fit AS ({STATION_AR1_FIT_SQL}),
last AS (
    SELECT start_station_id, arg_max(num_trips, trip_date)::DOUBLE AS v0, max(trip_date) AS last_date
    FROM s GROUP BY 1
),
steps(start_station_id, h, v) AS (
    SELECT l.start_station_id, 0, l.v0 FROM last l
    UNION ALL
    SELECT st.start_station_id, st.h + 1,
           CASE WHEN f.phi IS NULL THEN f.c ELSE f.c + f.phi * st.v END
    FROM steps st JOIN fit f USING (start_station_id)
    WHERE st.h < 30
)
SELECT st.start_station_id,
       CAST(l.last_date + st.h * INTERVAL 1 DAY AS TIMESTAMP) AS forecast_timestamp,
       st.v AS forecast_value
FROM steps st JOIN last l USING (start_station_id)
WHERE st.h >= 1
"""

# Trips of the 30 days after each station's series, which the monitoring compares with the forecasts.
STATION_TRIPS_AFTER_SERIES_SQL = f"""
WITH ends AS (SELECT start_station_id, max(trip_date) AS last_date FROM ({STATION_SERIES_GAP_FILL_SQL}) GROUP BY 1),
days AS (SELECT start_station_id, CAST(last_date + h * INTERVAL 1 DAY AS DATE) AS trip_date FROM ends, range(1, 31) AS steps(h)),
counts AS (
    SELECT start_station_id, CAST(timezone('UTC', starttime) AS DATE) AS trip_date, count(*) AS n FROM bike_trips GROUP BY ALL
),
latest AS (SELECT CAST(timezone('UTC', max(starttime)) AS DATE) AS until FROM bike_trips)
SELECT start_station_id, trip_date, CASE WHEN trip_date <= until THEN coalesce(n, 0) END AS actual_trips
FROM days LEFT JOIN counts USING (start_station_id, trip_date), latest
"""

PARQUET_LOAD_REPLACE_COUNT_SQL = """
SELECT count(*) AS n_rows, 11::INTEGER AS n_columns,
       ['tripduration', 'starttime', 'stoptime', 'start_station_id', 'start_station_name',
        'end_station_id', 'end_station_name', 'bikeid', 'usertype', 'birth_year', 'gender'] AS column_names
FROM bike_trips
"""

STATION_AR1_FORECAST_INTERVAL_SQL = f"""
WITH f AS ({STATION_AR1_FORECAST_SQL}),
fit AS ({STATION_AR1_FIT_SQL}),
last AS (SELECT start_station_id, max(trip_date) AS last_date FROM ({STATION_SERIES_GAP_FILL_SQL}) GROUP BY 1),
steps AS (
    SELECT f.*, fit.phi, fit.sigma2, date_diff('day', l.last_date, CAST(f.forecast_timestamp AS DATE)) AS h
    FROM f JOIN fit USING (start_station_id) JOIN last l USING (start_station_id)
),
var AS (
    SELECT *, CASE WHEN phi IS NULL THEN sigma2
                   ELSE sigma2 * list_sum([pow(phi, 2 * j) FOR j IN range(0, h)]) END AS var_h
    FROM steps
)
SELECT start_station_id, forecast_timestamp, forecast_value,
       forecast_value - 1.96 * sqrt(var_h) AS lower_95, forecast_value + 1.96 * sqrt(var_h) AS upper_95
FROM var
"""

STATION_FLOW_SQL = """
WITH gone AS (
    SELECT CAST(timezone('UTC', starttime) AS DATE) AS flow_date, start_station_id AS station_id, count(*) AS departures
    FROM bike_trips WHERE start_station_id IS NOT NULL GROUP BY ALL
),
come AS (
    SELECT CAST(timezone('UTC', stoptime) AS DATE) AS flow_date, end_station_id AS station_id, count(*) AS arrivals
    FROM bike_trips WHERE end_station_id IS NOT NULL AND stoptime IS NOT NULL GROUP BY ALL
)
SELECT flow_date, station_id, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) - coalesce(departures, 0) AS net_flow
FROM gone FULL JOIN come USING (flow_date, station_id)
"""
