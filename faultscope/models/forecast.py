"""Forecast daily failures per client four weeks ahead, using one regression pooled across all clients."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.states import FAILED
from faultscope.functions.times import day_of
from faultscope.operators.history import History
from faultscope.sinks.folders import materialize

HORIZON_DAYS = 28

# Lookback window sizes, in periods of HORIZON_DAYS days.
_RECENT_PERIODS = 2
_LONG_PERIODS = 13
# Monthly jobs increase the load during the first days of each month.
_MONTH_START_DAYS = 5


def _build_daily_series(history: History, cutoff: date) -> DataFrame:
    """Return zero-filled daily ``failures`` through the horizon for each client with a failure before ``cutoff``."""
    day = F.col("day")
    last_day = cutoff + timedelta(days=HORIZON_DAYS - 1)
    counts = materialize(
        history.run_counts(states=[FAILED], day=day_of(F.col("ts")))
        .filter(day <= F.lit(last_day))
        .groupBy("client_id", "day")
        .agg(F.sum("count_failed").alias("failures"))
    )
    first_day = F.least(
        F.min(day), F.lit(cutoff - timedelta(days=_RECENT_PERIODS * HORIZON_DAYS))
    )
    return (
        counts.filter(day < F.lit(cutoff))
        .groupBy("client_id")
        .agg(F.explode(F.sequence(first_day, F.lit(last_day))).alias("day"))
        .join(counts, ["client_id", "day"], "left")
        .fillna(0)
    )


def forecast_failures(history: History, cutoff: date) -> DataFrame:
    """Return daily ``forecast`` and ``actual_failures`` per client for the 28 days starting at ``cutoff``.

    The model is trained on earlier 28-day periods, using calendar features and the client's mean level
    before each period. Counts are transformed with ``ln(1 + count)`` so that one outlier day doesn't dominate
    the level. ``baseline``, for comparison, is the mean of the same weekday over the last eight weeks.
    """
    day = F.col("day")
    period = F.col("period")
    label = F.log1p("failures")

    def trailing_mean(value: Column | str, periods: int, *extra_keys: Column) -> Column:
        return F.avg(value).over(
            Window.partitionBy("client_id", *extra_keys)
            .orderBy(period)
            .rangeBetween(-periods, -1)
        )

    series = materialize(
        _build_daily_series(history, cutoff)
        .withColumn("period", F.floor(F.datediff(day, F.lit(cutoff)) / HORIZON_DAYS))
        .withColumns(
            {
                "level": trailing_mean(label, _LONG_PERIODS),
                "recent_level": trailing_mean(label, _RECENT_PERIODS),
            }
        )
        .withColumn(
            "baseline", trailing_mean("failures", _RECENT_PERIODS, F.weekday(day))
        )
        .filter(F.col("level").isNotNull())
    )

    # Calendar effects are multiplicative at low levels and additive at high ones; the saturating term allows for both.
    scales = {"level": F.col("level"), "saturation": F.tanh("level")}
    calendar_flags = {
        f"weekday_{weekday}": F.weekday(day) == weekday for weekday in range(7)
    }
    calendar_flags["month_start"] = F.dayofmonth(day) <= _MONTH_START_DAYS
    interactions = {
        f"{scale_name}_{flag_name}": scale * flag.cast("int")
        for scale_name, scale in scales.items()
        for flag_name, flag in calendar_flags.items()
    }
    assembler = VectorAssembler(
        inputCols=["recent_level", *interactions], outputCol="features"
    )
    features_df = assembler.transform(
        series.withColumns({**interactions, "label": label})
    )

    train_df = features_df.filter(period < 0)
    horizon_df = features_df.filter(period == 0)
    if train_df.filter("failures > 0").isEmpty():
        horizon_df = horizon_df.withColumn("prediction", F.col("level"))
    else:
        horizon_df = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(train_df)
            .transform(horizon_df)
        )
    forecast = F.expm1(F.greatest("prediction", F.lit(0.0))).alias("forecast")
    return horizon_df.select(
        "client_id",
        day,
        F.col("failures").alias("actual_failures"),
        "baseline",
        forecast,
    )
