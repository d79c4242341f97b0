"""Keyed daily time series: counting, gap filling, weekly profile, holidays, AR(1).

All native Spark. A series row is ``(key, date, value)``; per-key work is bounded by
the number of days in the key's range, never by the number of raw events, so a key
holding a third of the events costs no more than any other after the first count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def daily_series_counts(
    df: DataFrame, ts: str, key: str, lo: str, hi: str, date_col: str = "trip_date", count_col: str = "num_trips"
) -> DataFrame:
    """Events per UTC day and key with ``ts`` in [lo, hi] (timestamps, both inclusive).

    Days without events have no row; a null key is its own group. The range filter is
    pushed into the Parquet scan.
    """
    lo_ts = F.lit(lo).cast("timestamp")
    hi_ts = F.lit(hi).cast("timestamp")
    return (
        df.where(F.col(ts).between(lo_ts, hi_ts))
        .groupBy(F.to_date(F.col(ts)).alias(date_col), F.col(key))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def gap_fill(daily: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """Every date from each key's first to last date; missing days get 0.

    The calendar per key is generated from the key's range with ``sequence`` and
    joined back to the counts on (key, date).
    """
    present = daily.where(F.col(key).isNotNull())
    ranges = present.groupBy(key).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    calendar = ranges.select(
        key, F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 DAY"))).alias(date_col)
    )
    return (
        calendar.join(present.select(key, date_col, value_col), on=[key, date_col], how="left")
        .select(key, date_col, F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col))
    )


def iso_weekday(date: Column) -> Column:
    """Day of the week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(date) + 1).cast("int")


def weekday_profile(series: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """Mean value per key and weekday over the series, zero days included."""
    return series.groupBy(key, iso_weekday(F.col(date_col)).alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(value_col).cast("double").alias("mean_trips"),
    )


# US federal holidays: name, month, and either a fixed day or (weekday, nth) with
# weekday 0 = Monday and nth = -1 for the last one in the month; the year the
# holiday was first observed is given where it is recent.
US_FEDERAL_HOLIDAYS = [
    ("New Year's Day", 1, ("fixed", 1), None),
    ("Martin Luther King Jr. Day", 1, ("nth", 0, 3), 1986),
    ("Washington's Birthday", 2, ("nth", 0, 3), None),
    ("Memorial Day", 5, ("nth", 0, -1), None),
    ("Juneteenth National Independence Day", 6, ("fixed", 19), 2021),
    ("Independence Day", 7, ("fixed", 4), None),
    ("Labor Day", 9, ("nth", 0, 1), None),
    ("Columbus Day", 10, ("nth", 0, 2), None),
    ("Veterans Day", 11, ("fixed", 11), None),
    ("Thanksgiving Day", 11, ("nth", 3, 4), None),
    ("Christmas Day", 12, ("fixed", 25), None),
]


def _rule_date(year: int, month: int, rule: tuple) -> dt.date:
    if rule[0] == "fixed":
        day = dt.date(year, month, rule[1])
        # A holiday on a Saturday is observed the Friday before, on a Sunday the Monday after.
        if day.weekday() == 5:
            return day - dt.timedelta(days=1)
        if day.weekday() == 6:
            return day + dt.timedelta(days=1)
        return day
    _, weekday, nth = rule
    if nth > 0:
        first = dt.date(year, month, 1)
        offset = (weekday - first.weekday()) % 7
        return first + dt.timedelta(days=offset + 7 * (nth - 1))
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    return last - dt.timedelta(days=(last.weekday() - weekday) % 7)


def us_holiday_dates(first_year: int, last_year: int) -> list[tuple[str, dt.date]]:
    """Observed US federal holiday dates for a span of years, by the rules above."""
    out = []
    for year in range(first_year, last_year + 1):
        for name, month, rule, since in US_FEDERAL_HOLIDAYS:
            if since is None or year >= since:
                out.append((name, _rule_date(year, month, rule)))
    return out


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int, region: str = "US") -> DataFrame:
    """Holiday table ``(holiday, holiday_date)``; about ten rows per year."""
    if region != "US":
        raise ValueError(f"no holiday rules for region {region!r}")
    rows = us_holiday_dates(first_year, last_year)
    return spark.createDataFrame(rows, "holiday string, holiday_date date")


def holiday_effects(series: DataFrame, holidays: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """Effect of each holiday on each key's series.

    The effect is the day's value minus the key's mean on non-holiday days of the same
    weekday (the weekly model without the holiday); with no such days, minus the
    mean over all non-holiday days, and 0 with none at all. Holidays outside a key's
    range have no row. The holiday table is a few rows per year, so it is broadcast.
    """
    hol = F.broadcast(holidays)
    marked = series.join(hol, series[date_col] == hol["holiday_date"], "left")
    wd = iso_weekday(F.col(date_col))
    normal = marked.where(F.col("holiday").isNull())
    by_weekday = normal.groupBy(key, wd.alias("_wd")).agg(F.avg(value_col).alias("_wd_mean"))
    overall = normal.groupBy(key).agg(F.avg(value_col).alias("_all_mean"))
    hits = marked.where(F.col("holiday").isNotNull()).withColumn("_wd", wd)
    return (
        hits.join(by_weekday, [key, "_wd"], "left")
        .join(overall, [key], "left")
        .select(
            key,
            "holiday",
            "holiday_date",
            (F.col(value_col) - F.coalesce(F.col("_wd_mean"), F.col("_all_mean"), F.col(value_col)))
            .cast("double")
            .alias("effect"),
        )
    )


def ar1_fit(series: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """AR(1) by ordinary least squares of y[t] on y[t-1], per key.

    ``phi``/``c`` are the slope and intercept; ``sigma2`` the mean squared residual over
    the ``n_pairs`` pairs. With fewer than two pairs or a constant y[t-1], ``phi`` is
    null, ``c`` the series mean and ``sigma2`` the population variance of the series.
    The lag is a window over each key's dates (one key's days, not its raw events).
    """
    w = Window.partitionBy(key).orderBy(date_col)
    pairs = series.select(key, F.col(value_col).cast("double").alias("y"), F.lag(value_col).over(w).cast("double").alias("x"))
    x, y = F.col("x"), F.col("y")
    has_pair = x.isNotNull()
    px, py = F.when(has_pair, x), F.when(has_pair, y)
    stats = pairs.groupBy(key).agg(
        F.count(px).alias("n_pairs"),
        F.var_pop(px).alias("vx"),
        F.covar_pop(px, py).alias("cxy"),
        F.var_pop(py).alias("vy"),
        F.avg(px).alias("mx"),
        F.avg(py).alias("my"),
        F.avg("y").alias("mean_all"),
        F.var_pop("y").alias("var_all"),
    )
    regress = (F.col("n_pairs") >= 2) & (F.col("vx") > 0)
    phi = F.col("cxy") / F.col("vx")
    return stats.select(
        key,
        F.when(regress, F.col("my") - phi * F.col("mx")).otherwise(F.col("mean_all")).alias("c"),
        F.when(regress, phi).cast("double").alias("phi"),
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        F.when(regress, F.greatest(F.col("vy") - F.col("cxy") * F.col("cxy") / F.col("vx"), F.lit(0.0)))
        .otherwise(F.col("var_all"))
        .alias("sigma2"),
    )


def ar1_forecast(
    fit: DataFrame, series: DataFrame, key: str, date_col: str, value_col: str, horizon: int = 30
) -> DataFrame:
    """Forecasts v[h] = c + phi * v[h-1] from the last value, h = 1..horizon.

    The recursion is evaluated per row with ``aggregate`` over ``sequence(1, h)``, the
    same arithmetic as stepping through the days. ``forecast_timestamp`` is midnight UTC
    of the key's last date plus h days.
    """
    last = series.groupBy(key).agg(F.max_by(value_col, date_col).alias("_v0"), F.max(date_col).alias("_last"))
    steps = fit.join(last, key).select(key, "c", "phi", "_v0", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    value = F.when(
        F.col("phi").isNull(), F.col("c")
    ).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), F.col("h")),
            F.col("_v0").cast("double"),
            lambda acc, _x: F.col("c") + F.col("phi") * acc,
        )
    )
    return steps.select(
        key,
        F.date_add(F.col("_last"), F.col("h")).cast("timestamp").alias("forecast_timestamp"),
        value.cast("double").alias("forecast_value"),
    )


def ar1_forecast_interval(
    fit: DataFrame, series: DataFrame, key: str, date_col: str, value_col: str, horizon: int = 30, z: float = 1.96
) -> DataFrame:
    """AR(1) forecasts with a normal prediction interval of ``z`` standard errors.

    The h-step error variance is sigma2 * (1 + phi^2 + ... + phi^(2(h-1))); with a null
    phi (the mean model) it is sigma2 at every step.
    """
    point = ar1_forecast(fit, series, key, date_col, value_col, horizon)
    last = series.groupBy(key).agg(F.max(date_col).alias("_last"))
    steps = point.join(last, key).join(fit.select(key, "phi", "sigma2"), key)
    h = F.datediff(F.to_date("forecast_timestamp"), F.col("_last"))
    var_h = F.when(F.col("phi").isNull(), F.col("sigma2")).otherwise(
        F.aggregate(F.sequence(F.lit(0), h - 1), F.lit(0.0), lambda acc, j: acc + F.pow(F.col("phi"), 2 * j))
        * F.col("sigma2")
    )
    se = F.sqrt(var_h)
    return steps.select(
        key,
        "forecast_timestamp",
        "forecast_value",
        (F.col("forecast_value") - z * se).alias("lower_95"),
        (F.col("forecast_value") + z * se).alias("upper_95"),
    )
