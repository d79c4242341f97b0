"""Automatically chosen ARIMA models per series, fitted with Spark's grouped pandas API.

Preparation is native Spark (``series``): the weekly profile and the holiday effects
are estimated per key and removed, leaving a residual series per key. Only the order
search runs in Python, once per key in ``mapInPandas`` over partitions sorted by
key, on that key's daily values (one row per day, so a key's group is bounded by its
date range, never by the number of raw events behind it).

Per key: the differencing order d (0 or 1) follows the KPSS level-stationarity test
(Kwiatkowski et al., 1992) at the 5% level; ARMA(p, q) for p <= 3, q <= 2 is
estimated by the Hannan-Rissanen regressions (1982); the order with the least AIC on
a common sample wins (after Hyndman and Khandakar, 2008), among fits that are
stationary and invertible. Short or constant series fall back to their mean.

Forecasts add the weekday profile back, and holiday effects by holiday name for
future holiday dates. One bad series never fails the job: it gets the mean model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.series import iso_weekday

MAX_P = 3
MAX_Q = 2
KPSS_CRITICAL_5PCT = 0.463
MIN_OBS = 21

MODEL_SCHEMA = (
    "key long, status string, p int, d int, q int, n_obs long, variance double, log_likelihood double, aic double, "
    "const double, ar array<double>, ma array<double>, z_tail array<double>, e_tail array<double>, last_r double, "
    "last_date date, weekday_means array<double>"
)


def prepare_residuals(series: DataFrame, holidays: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """``(key, date, y, weekday, seasonal, effect)``: the weekly profile over non-holiday
    days and each holiday's effect (the day's excess over that profile), per key."""
    hol = F.broadcast(holidays.select("holiday", "holiday_date"))
    marked = series.join(hol, series[date_col] == hol["holiday_date"], "left").withColumn("_wd", iso_weekday(F.col(date_col)))
    normal = marked.where(F.col("holiday").isNull())
    by_wd = normal.groupBy(key, "_wd").agg(F.avg(value_col).alias("_wd_mean"))
    overall = marked.groupBy(key).agg(F.avg(value_col).alias("_all_mean"))
    out = marked.join(by_wd, [key, "_wd"], "left").join(overall, key)
    seasonal = F.coalesce(F.col("_wd_mean"), F.col("_all_mean"))
    return out.select(
        F.col(key).alias("key"),
        F.col(date_col).alias("date"),
        F.col(value_col).cast("double").alias("y"),
        F.col("_wd").alias("weekday"),
        seasonal.alias("seasonal"),
        F.when(F.col("holiday").isNotNull(), F.col(value_col) - seasonal).otherwise(F.lit(0.0)).alias("effect"),
    )


def _kpss(x: np.ndarray) -> float:
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(np.ceil(4 * (n / 100.0) ** 0.25))
    lrv = e @ e / n
    for lag in range(1, min(lags, n - 1) + 1):
        lrv += 2 * (1 - lag / (lags + 1)) * (e[lag:] @ e[:-lag]) / n
    return float(s @ s / (n * n * lrv)) if lrv > 1e-12 else 0.0


def _lagged(x: np.ndarray, lags: int, t0: int) -> np.ndarray:
    return np.column_stack([x[t0 - i : len(x) - i] for i in range(1, lags + 1)]) if lags else np.empty((len(x) - t0, 0))


def _roots_ok(coefs: np.ndarray, sign: float) -> bool:
    if len(coefs) == 0:
        return True
    poly = np.concatenate([[1.0], sign * coefs])[::-1]
    roots = np.roots(poly)
    return bool(np.all(np.abs(roots) > 1.001))


def _fit_arma(z: np.ndarray, e_hat: np.ndarray, p: int, q: int, const: bool, t0: int):
    """Hannan-Rissanen second stage: regress z[t] on its lags and lagged first-stage
    residuals; the fit is scored on the regression residuals (vectorised)."""
    n = len(z)
    cols = [np.ones(n - t0)] if const else []
    X = np.column_stack(cols + [_lagged(z, p, t0), _lagged(e_hat, q, t0)]) if (const or p or q) else np.empty((n - t0, 0))
    y = z[t0:]
    beta = np.linalg.lstsq(X, y, rcond=None)[0] if X.shape[1] else np.empty(0)
    c = float(beta[0]) if const else 0.0
    phi = beta[int(const) : int(const) + p]
    theta = beta[int(const) + p :]
    if not (_roots_ok(phi, -1.0) and _roots_ok(theta, 1.0)):
        return None
    res = y - X @ beta if X.shape[1] else y
    sigma2 = float(res @ res / len(res))
    if not np.isfinite(sigma2):
        return None
    ll = -0.5 * len(res) * (np.log(2 * np.pi * max(sigma2, 1e-12)) + 1)
    k = p + q + int(const) + 1
    return dict(const=c, ar=phi, ma=theta, variance=sigma2, log_likelihood=float(ll), aic=float(-2 * ll + 2 * k))


def _recursive_residuals(z: np.ndarray, e_hat: np.ndarray, fit: dict, t0: int) -> np.ndarray:
    """One-step residuals of the chosen model, for the shocks its forecasts start from."""
    p, q = len(fit["ar"]), len(fit["ma"])
    e = e_hat.copy()
    for t in range(t0, len(z)):
        pred = fit["const"] + sum(fit["ar"][i] * z[t - 1 - i] for i in range(p)) + sum(
            fit["ma"][j] * e[t - 1 - j] for j in range(q)
        )
        e[t] = z[t] - pred
    return e


def fit_one(r: np.ndarray) -> dict:
    """Choose and fit the ARIMA model of one residual series."""
    n = len(r)
    mean_model = dict(status="mean", p=0, d=0, q=0, const=float(r.mean()) if n else 0.0, ar=np.empty(0), ma=np.empty(0),
                      variance=float(r.var()) if n else 0.0, z=r, e=r - (r.mean() if n else 0.0))
    var = mean_model["variance"]
    mean_model["log_likelihood"] = float(-0.5 * n * (np.log(2 * np.pi * max(var, 1e-12)) + 1)) if n else 0.0
    mean_model["aic"] = float(-2 * mean_model["log_likelihood"] + 4)
    if n < MIN_OBS or var < 1e-12:
        return mean_model
    d = 1 if _kpss(r) > KPSS_CRITICAL_5PCT else 0
    z = np.diff(r) if d else r
    m = int(min(max(MAX_P + MAX_Q, np.log(len(z)) ** 2), len(z) // 4))
    if len(z) - m - MAX_Q < 10:
        return mean_model
    Xl = np.column_stack([np.ones(len(z) - m), _lagged(z, m, m)])
    a = np.linalg.lstsq(Xl, z[m:], rcond=None)[0]
    e_hat = np.zeros(len(z))
    e_hat[m:] = z[m:] - Xl @ a
    t0 = m + MAX_Q
    best = None
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1):
            fit = _fit_arma(z, e_hat, p, q, const=(d == 0), t0=max(t0, p))
            if fit and (best is None or fit["aic"] < best["aic"]):
                best = dict(fit, p=p, q=q)
    if best is None:
        return mean_model
    return dict(best, status="arima", d=d, z=z, e=_recursive_residuals(z, e_hat, best, t0))


def _fit_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    y = pdf["y"].to_numpy(float)
    r = y - pdf["seasonal"].to_numpy(float) - pdf["effect"].to_numpy(float)
    try:
        m = fit_one(r)
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        m = fit_one(np.empty(0))
    wd = pdf.groupby("weekday")["seasonal"].first()
    fill = float(pdf["seasonal"].mean()) if len(pdf) else 0.0
    weekday_means = [float(wd.get(i, fill)) for i in range(1, 8)]
    z, e = np.asarray(m["z"], float), np.asarray(m["e"], float)
    return pd.DataFrame(
        [
            dict(
                key=int(pdf["key"].iloc[0]), status=m["status"], p=m["p"], d=m["d"], q=m["q"], n_obs=len(pdf),
                variance=m["variance"], log_likelihood=m["log_likelihood"], aic=m["aic"], const=m["const"],
                ar=[float(x) for x in m["ar"]], ma=[float(x) for x in m["ma"]],
                z_tail=[float(x) for x in z[-MAX_P:]], e_tail=[float(x) for x in e[-MAX_Q:]],
                last_r=float(r[-1]) if len(r) else 0.0, last_date=pdf["date"].iloc[-1], weekday_means=weekday_means,
            )
        ]
    )


def _fit_sorted_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fit every key of a partition sorted by (key, date); a key's rows may span batches."""
    pending: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch["key"].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        parts = np.split(np.arange(len(batch)), cuts)
        for i, idx in enumerate(parts):
            piece = batch.iloc[idx]
            if pending and pending[0]["key"].iloc[0] != piece["key"].iloc[0]:
                yield _fit_groups(pd.concat(pending, ignore_index=True))
                pending = []
            pending.append(piece)
            if i < len(parts) - 1:
                yield _fit_groups(pd.concat(pending, ignore_index=True))
                pending = []
    if pending:
        yield _fit_groups(pd.concat(pending, ignore_index=True))


def fit_models(prepared: DataFrame, partitions: int | None = None) -> DataFrame:
    """One model row per key (schema ``MODEL_SCHEMA``).

    The input is small in bytes (one row per key and day) but every key costs CPU in
    Python, so it is spread over an explicit number of partitions (default: the
    cluster's cores, ``defaultParallelism``) by a hash of the key, sorted by key and
    date within each partition, and fitted key by key with ``mapInPandas``. A
    repartition with an explicit count is not coalesced by adaptive execution, whereas
    a grouped shuffle of such small data would be merged into a handful of tasks.
    """
    n = partitions or prepared.sparkSession.sparkContext.defaultParallelism
    spread = prepared.repartition(n, F.xxhash64("key")).sortWithinPartitions("key", "date")
    return spread.mapInPandas(_fit_sorted_partition, MODEL_SCHEMA)


def forecast_one(model: dict, horizon: int) -> np.ndarray:
    """Residual forecasts r[1..horizon] of one model (future shocks zero)."""
    p, q, d = model["p"], model["q"], model["d"]
    ar, ma = np.asarray(model["ar"], float), np.asarray(model["ma"], float)
    z = list(np.asarray(model["z_tail"], float))
    e = list(np.asarray(model["e_tail"], float))
    out = []
    for _ in range(horizon):
        zh = model["const"] + sum(ar[i] * z[-1 - i] for i in range(p)) + sum(ma[j] * e[-1 - j] for j in range(q) if j < len(e))
        z.append(zh)
        e.append(0.0)
        out.append(zh)
    z_hat = np.asarray(out)
    return model["last_r"] + np.cumsum(z_hat) if d == 1 else z_hat


def standard_errors(model: dict, horizon: int) -> np.ndarray:
    """Standard errors of the forecasts for steps 1 to ``horizon``.

    A forecast's error is the sum of the shocks since the last observation, weighted by the
    model's moving-average form; differencing adds the weights up.
    """
    ar, ma = np.asarray(model["ar"], float), np.asarray(model["ma"], float)
    weights = np.zeros(horizon)
    weights[0] = 1.0
    for j in range(1, horizon):
        recent = weights[max(0, j - len(ar)) : j][::-1]
        weights[j] = ar[: len(recent)] @ recent + (ma[j - 1] if j <= len(ma) else 0.0)
    if model["d"]:
        weights = np.cumsum(weights)
    return np.sqrt(model["variance"] * np.cumsum(weights**2))


def _forecast_path(model: dict, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Residual forecasts and their standard errors; a path that leaves the finite numbers falls back to the mean."""
    with np.errstate(all="ignore"):
        values, errors = forecast_one(model, horizon), standard_errors(model, horizon)
    if np.isfinite(values).all() and np.isfinite(errors).all():
        return values, errors
    mean, spread = (x if np.isfinite(x) else 0.0 for x in (model["const"], model["variance"]))
    return np.full(horizon, mean), np.full(horizon, np.sqrt(max(spread, 0.0)))


def with_holiday_effects(models: DataFrame, effects: DataFrame) -> DataFrame:
    """Models that carry their keys' mean effect of each holiday, and so all that a forecast needs."""
    mean = effects.groupBy("key", "holiday").agg(F.avg("effect").alias("effect"))
    maps = mean.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("holiday", "effect"))).alias("holiday_effects"))
    return models.join(maps, "key", "left")


def forecast(models: DataFrame, holidays: DataFrame, effects: DataFrame | None = None, horizon: int = 30) -> DataFrame:
    """``(key, h, date, forecast_value, standard_error)`` for h = 1..horizon after each key's last date.

    Future holiday dates get the key's estimated effect for that holiday (0 when it was
    never seen), from ``effects`` or from the models themselves. Model rows are
    independent, so nothing is shuffled.
    """
    if effects is not None:
        models = with_holiday_effects(models, effects)

    def path(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [_forecast_path(model, horizon) for model in batch.to_dict("records")]
        return pd.DataFrame({"value": [r[0].tolist() for r in rows], "error": [r[1].tolist() for r in rows]})

    needed = F.struct("p", "q", "d", "const", "ar", "ma", "z_tail", "e_tail", "last_r", "variance")
    paths = models.withColumn("path", F.pandas_udf(path, "value array<double>, error array<double>")(needed))
    steps = paths.select("key", "last_date", "weekday_means", "holiday_effects", F.posexplode(F.arrays_zip("path.value", "path.error")).alias("at", "step"))
    dated = steps.withColumn("h", F.col("at") + 1).withColumn("date", F.date_add("last_date", F.col("h")))
    hol = F.broadcast(holidays.select("holiday", F.col("holiday_date").alias("date")))
    effect = F.coalesce(F.try_element_at("holiday_effects", F.col("holiday")), F.lit(0.0))
    value = F.col("step.value") + F.element_at("weekday_means", iso_weekday(F.col("date"))) + effect
    return dated.join(hol, "date", "left").select("key", "h", "date", value.alias("forecast_value"), F.col("step.error").alias("standard_error"))


def holiday_effect_table(prepared: DataFrame, holidays: DataFrame) -> DataFrame:
    """``(key, holiday, effect)`` from prepared residual rows."""
    hol = F.broadcast(holidays.select("holiday", F.col("holiday_date").alias("date")))
    return prepared.join(hol, "date").select("key", "holiday", "effect")


def split_holdout(series: DataFrame, key: str, date_col: str, holdout: int, min_dates: int) -> DataFrame:
    """Series rows of keys with at least ``min_dates`` dates, marked ``_holdout`` for the last ``holdout``."""
    w = Window.partitionBy(key)
    ranked = series.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "_rank_desc", F.row_number().over(w.orderBy(F.col(date_col).desc()))
    )
    return ranked.where(F.col("_n") >= min_dates).withColumn("_holdout", F.col("_rank_desc") <= holdout).drop("_rank_desc")
