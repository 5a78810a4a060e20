"""Material demand forecasting and segmentation, based on goods issues to customers."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, timedelta
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    date_add,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    map_entries,
    map_from_entries,
    map_keys,
    sort_array,
    stddev_pop,
    struct,
    try_element_at,
    when,
)

from millrace.functions.dates import day, days_between
from millrace.functions.numbers import or_zero, ratio, total
from millrace.models.runs import ModelRun, build_constant_model
from millrace.operators.movements import filter_customer_issues, deduplicate_movements
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_table

_HORIZON_WEEKS = 4
# Decay half-lives in weeks: the candidates for a material's share of demand, and a fixed value for total demand.
_SHARE_HALF_LIVES = (2, 4, 8, 16, 52)
_LEVEL_HALF_LIFE = 1
# Week offsets, relative to the first forecast week, at which each candidate half-life is backtested.
_BACKTEST_ORIGINS = range(-52, 0, _HORIZON_WEEKS)


def material_demand_forecast(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
    first_week: date | None = None,
) -> DataFrame:
    """Forecast four weeks of demand per material, alongside actual demand and a naive previous-week baseline.

    The forecast uses all postings before `first_week` and no later ones. Per-material demand is lumpy while total
    demand is smooth and seasonal, so the forecast is the material's share of past demand times the recent total.
    Weekly weights decay exponentially, using the half-life that backtests best over the past year. By default the
    last four full weeks are forecast, which measures the error and the `bias` (forecast / actual demand); pass a
    Monday as `first_week` to forecast future weeks. Actual demand is null for weeks that have not ended.
    """
    if first_week is None:
        first_week = settings.run_date - timedelta(
            days=settings.run_date.weekday(), weeks=_HORIZON_WEEKS
        )
    series_df = materialize(
        _weekly_series(read_table(spark, source, "mseg"), first_week)
    )
    weekly_df = (
        series_df.select(explode("demand"))
        .groupBy("key")
        .agg(F.sum(greatest("value", lit(0))))
    )
    weekly_totals = {
        week: float(units)
        for week, units in sorted(weekly_df.where("key < 0").collect())
    }
    half_life = _select_best_half_life(series_df, weekly_totals)

    week_start = date_add(day(first_week), 7 * col("ahead"))
    forecast_df = (
        series_df.withColumn(
            "pronostico",
            _decayed_demand(lit(0), lit(half_life))
            * _forecast_scale_factor(weekly_totals, 0, half_life),
        )
        .withColumn("ahead", explode(lit(list(range(_HORIZON_WEEKS)))))
        .select(
            "matnr",
            week_start.alias("semana"),
            when(
                date_add(week_start, 6) < day(settings.run_date),
                _demand_in(col("ahead")),
            ).alias("demanda_real"),
            _demand_in(lit(-1)).alias("ingenuo"),
            "pronostico",
        )
    )
    run = ModelRun(spark, output, "material_demand_forecast")
    forecast_df = run.keep_table("forecast", forecast_df)
    prediction_cols = {"forecast_error": "pronostico", "naive_error": "ingenuo"}
    actual = col("demanda_real").cast("double")
    metrics_df = forecast_df.where(actual.isNotNull()).agg(
        *(
            F.sum(F.abs(actual - col(pred_col))).alias(name)
            for name, pred_col in prediction_cols.items()
        ),
        ratio(F.sum("pronostico"), F.sum(actual)).alias("bias"),
    )
    run.publish(**metrics_df.first().asDict(), half_life_weeks=half_life)
    return forecast_df


def material_demand_segments(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster materials with k-means by shipment frequency, mean quantity and quantity variability.

    Segments with frequent, stable demand are make-to-stock candidates, and those with rare, erratic demand are
    make-to-order candidates. The centroids are published alongside the cluster assignments.
    """
    issues_df = filter_customer_issues(read_table(spark, source, "mseg")).where(
        isnotnull("matnr") & (col("menge") > 0)
    )
    mean_quantity = F.sum("menge").cast("double") / count("*")
    profiles_df = materialize(
        deduplicate_movements(issues_df, "matnr", "menge")
        .groupBy("matnr")
        .agg(
            count("*").alias("salidas"),
            mean_quantity.alias("cantidad_media"),
            (stddev_pop("menge") / mean_quantity).alias("variacion"),
        )
    )
    features = {
        "log_salidas": log("salidas"),
        "log_cantidad": log("cantidad_media"),
        "variacion": col("variacion"),
    }
    features_df = profiles_df.withColumn(
        "features",
        array_to_vector(
            array(*_standardise_features(profiles_df, list(features.values())))
        ),
    )
    model = (
        build_constant_model("segmento", "0")
        if profiles_df.isEmpty()
        else _fit_kmeans(features_df, segments)
    )

    run = ModelRun(spark, output, "material_demand_segments")
    assignments_df = run.keep_table(
        "segments",
        model.transform(features_df).select(
            *profiles_df.columns, col("segmento").cast("long")
        ),
    )
    centroids_df = assignments_df.groupBy("segmento").agg(
        count("*").alias("materiales"),
        *(avg(feature).alias(name) for name, feature in features.items()),
    )
    run.keep_table("centres", centroids_df)
    run.publish(segments=segments)
    return assignments_df


def _weekly_series(mseg: DataFrame, first_week: date) -> DataFrame:
    """Build a `demand` map from week offset to quantity for each material issued before `first_week` (week 0)."""
    week = floor(days_between(day(first_week), "budat") / 7).cast("int")
    issues_df = filter_customer_issues(mseg).where(
        isnotnull("matnr") & (week < _HORIZON_WEEKS)
    )
    return (
        deduplicate_movements(issues_df, "matnr", week.alias("week"), "menge")
        .groupBy("matnr", "week")
        .agg(total("menge").alias("units"))
        .groupBy("matnr")
        .agg(
            map_from_entries(sort_array(collect_list(struct("week", "units")))).alias(
                "demand"
            )
        )
        .where(array_min(map_keys("demand")) < 0)
    )


def _demand_in(week: Column) -> Column:
    return or_zero(try_element_at("demand", week))


def _decayed_demand(origin: Column, half_life: Column) -> Column:
    """Sum a material's demand over all weeks before `origin`, with weights that decay exponentially by age."""

    def add_weighted_week(acc: Column, entry: Column) -> Column:
        weight = when(
            entry["key"] < origin, F.pow(0.5, (origin - entry["key"]) / half_life)
        ).otherwise(0)
        return acc + weight * greatest(entry["value"], lit(0.0))

    return aggregate(
        map_entries(col("demand").cast("map<int, double>")), lit(0.0), add_weighted_week
    )


def _forecast_scale_factor(
    weekly_totals: Mapping[int, float], origin: int, half_life: int
) -> float:
    """Return the factor that scales `_decayed_demand` to a forecast: recent weekly total / total decayed demand."""

    def decayed_total(half_life_weeks: int) -> float:
        return sum(
            units * 0.5 ** ((origin - week) / half_life_weeks)
            for week, units in weekly_totals.items()
            if week < origin
        )

    level = decayed_total(_LEVEL_HALF_LIFE) * (2 ** (1 / _LEVEL_HALF_LIFE) - 1)
    return level / decayed_total(half_life) if level else 0.0


def _select_best_half_life(
    series_df: DataFrame, weekly_totals: Mapping[int, float]
) -> int:
    param_grid = [
        {
            "origin": origin,
            "half_life": half_life,
            "scale": _forecast_scale_factor(weekly_totals, origin, half_life),
        }
        for origin, half_life in product(_BACKTEST_ORIGINS, _SHARE_HALF_LIVES)
    ]
    param_array = from_json(
        lit(json.dumps(param_grid)),
        "array<struct<origin: int, half_life: int, scale: double>>",
    )
    origin = col("origin")
    abs_error = sum(
        F.abs(_demand_in(origin + offset) - col("guess"))
        for offset in range(_HORIZON_WEEKS)
    )
    errors = (
        series_df.select("demand", inline(param_array))
        .withColumn("guess", _decayed_demand(origin, col("half_life")) * col("scale"))
        .groupBy("half_life")
        # Sum the errors as decimals so that the selected half-life does not depend on row order.
        .agg(F.sum(abs_error.cast("decimal(28,3)")))
        .collect()
    )
    return (
        min(errors, key=lambda row: (row[1], -row[0]))[0]
        if errors
        else max(_SHARE_HALF_LIVES)
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / std if std else lit(0.0)
        for feature, (mean, std) in zip(features, stats, strict=True)
    ]


def _fit_kmeans(features_df: DataFrame, segments: int) -> PipelineModel:
    return PipelineModel(
        [
            KMeans(
                k=segments, predictionCol="segmento", seed=1, maxIter=50, tol=0.005
            ).fit(features_df)
        ]
    )
