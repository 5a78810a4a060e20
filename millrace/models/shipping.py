"""Late shipment risk model for new order lines."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit, log1p, try_mod, when

from millrace.functions.dates import day, days_between
from millrace.functions.numbers import clamp
from millrace.functions.text import normalize_code
from millrace.models.runs import ModelRun
from millrace.operators.fulfilment import ON_TIME, with_shipping_status
from millrace.operators.joins import attach, hint_sort_merge, union_by_name
from millrace.operators.materials import stock_policy
from millrace.operators.orders import LINE_KEY
from millrace.operators.units import PIECE, pack_size
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_tables

# All features are available at order entry.
_FEATURES = [
    "log_days_allowed",
    "already_due",
    "zona_logistica",
    "centro_vbap",
    "policy",
    "breaks_pack",
]
_MAX_LEAD_TIME_DAYS = 45


def late_shipment_risk(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability that each recent domestic order line misses its preferred date.

    Trains a logistic regression on the lines that were both created and due before `settings.risk_training_end`,
    and scores those created on or after it. The actual outcome is included where known.
    """
    cutoff = settings.risk_training_end
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "masters"), settings
    )
    lines_df = materialize(_build_labelled_lines(sales))
    run = ModelRun(spark, output, "late_shipment_risk")
    model = run.keep_model(_train_model(lines_df, cutoff))
    scores_df = run.keep_table(
        "scores",
        model.transform(lines_df.where(col("fecha_creacion") >= day(cutoff))).select(
            *LINE_KEY, "tarde", vector_to_array("probability")[1].alias("riesgo")
        ),
    )
    eval_df = (
        scores_df.where(isnotnull("tarde"))
        .groupBy("riesgo", col("tarde").cast("double").alias("label"))
        .count()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="riesgo", weightCol="count"
    )
    run.publish(area_under_roc=evaluator.evaluate(eval_df), trained_before=cutoff)
    return scores_df


def _build_labelled_lines(sales: DomesticSales) -> DataFrame:
    settings = sales.settings
    materials_df = sales.tables["mara"].select(
        "matnr",
        normalize_code(stock_policy(settings)).alias("policy"),
        pack_size().alias("pack"),
    )
    due_date = col("fecha_entrega_preferente_efectiva")
    lead_time_days = days_between("fecha_creacion", due_date)
    return (
        with_shipping_status(
            sales.with_routing(sales.lines_with_deliveries()), settings
        )
        .transform(attach, hint_sort_merge(materials_df), matnr="material")
        .withColumns(
            {
                "tarde": when(
                    due_date < day(settings.run_date), col("envio_a_tiempo") != ON_TIME
                ),
                "log_days_allowed": log1p(
                    clamp(lead_time_days, 0, _MAX_LEAD_TIME_DAYS)
                ),
                "already_due": lead_time_days < 0,
                "breaks_pack": (col("um_venta") == PIECE)
                & (try_mod("cantidad_venta", "pack") != 0),
            }
        )
        .select(*LINE_KEY, "fecha_creacion", due_date.alias("due"), "tarde", *_FEATURES)
    )


def _train_model(lines_df: DataFrame, cutoff: date) -> PipelineModel:
    train_df = (
        lines_df.where(greatest("fecha_creacion", "due") < day(cutoff))
        .where(isnotnull("tarde"))
        .groupBy(*_FEATURES, col("tarde").cast("long").alias("label"))
        .count()
    )
    # Add one example per class with null features as a uniform prior, so training works with little history.
    prior_df = lines_df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), lit(1).alias("count")
    )
    classifier = LogisticRegression(weightCol="count", regParam=0.01, maxIter=15)
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=2**12)
    return Pipeline(stages=[hasher, classifier]).fit(
        union_by_name([train_df, prior_df])
    )
