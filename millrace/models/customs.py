"""Models that predict the product family and price of customs declarations."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    translate,
    upper,
)

from millrace.functions.dates import day, days_between
from millrace.functions.numbers import ratio
from millrace.functions.text import trim_whitespace
from millrace.models.runs import ModelRun, build_constant_model
from millrace.operators.customs import parse_valid_rows
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_table

_PRICE_FEATURES = [
    "tipo_familia",
    "tipo_subfamilia",
    "partida_arancelaria",
    "pais_destino",
    "years",
]


def customs_family_classifier(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Predict the product family from the description for recent or unlabelled declarations.

    Trains a Naive Bayes classifier on the labelled declarations before `settings.customs_training_end` and
    evaluates its accuracy on the remaining labelled ones.
    """
    valid_df = parse_valid_rows(read_table(spark, source, "customs")).where(
        trim_whitespace("descripcion") != ""
    )
    is_train = (col("periodo") < day(settings.customs_training_end)) & isnotnull(
        "tipo_familia"
    )
    train_df = materialize(
        valid_df.where(is_train)
        .groupBy(description_tokens().alias("terms"), "tipo_familia")
        .count()
    )
    run = ModelRun(spark, output, "customs_family_classifier")
    model = run.keep_model(_train_classifier(train_df))

    descriptions_df = (
        valid_df.where(~is_train)
        .groupBy("descripcion", "tipo_familia")
        .agg(count("*").alias("filas"))
    )
    predictions_df = model.transform(
        descriptions_df.withColumn("terms", description_tokens())
    )
    scores_df = run.keep_table(
        "scores", predictions_df.select(*descriptions_df.columns, "familia_predicha")
    )
    is_correct = col("familia_predicha").eqNullSafe(col("tipo_familia")).cast("long")
    metrics_df = scores_df.where(isnotnull("tipo_familia")).agg(
        _weighted_mean(is_correct, "filas").alias("accuracy"),
        F.sum("filas").alias("labelled_rows"),
    )
    run.publish(**metrics_df.first().asDict())
    return scores_df


def customs_price_model(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Return each recent declaration's actual and predicted log price per kilogram. Large residuals warrant review.

    Trains a ridge regression on product, destination and a linear trend, using the declarations before
    `settings.customs_training_end`. Its error is reported alongside a baseline that predicts the training mean.
    """
    cutoff = day(settings.customs_training_end)
    valid_df = (
        parse_valid_rows(read_table(spark, source, "customs"))
        .where((col("us_fob") > 0) & (col("peso_neto") > 0))
        .withColumns(
            {
                "log_precio": log(col("us_fob") / col("peso_neto")),
                "years": days_between(cutoff, "periodo") / 365,
            }
        )
    )
    # Least squares on group means, weighted by group size, gives the same fit as on the individual rows.
    train_df = materialize(
        valid_df.where((col("periodo") < cutoff) & (col("log_precio") < float("inf")))
        .groupBy(*_PRICE_FEATURES)
        .agg(avg("log_precio").alias("label"), count("*").alias("count"))
    )
    (baseline,) = train_df.agg(_weighted_mean(col("label"), "count")).first()
    run = ModelRun(spark, output, "customs_price_model")
    model = run.keep_model(
        build_constant_model("log_precio_esperado", "0D")
        if baseline is None
        else _train_price_model(train_df)
    )

    scores_df = run.keep_table(
        "scores",
        model.transform(valid_df.where(col("periodo") >= cutoff)).select(
            "numero_de_aceptacion",
            "calmonth",
            "tipo_familia",
            "pais_destino",
            "log_precio",
            "log_precio_esperado",
        ),
    )
    predictions = {
        "mean_absolute_error": col("log_precio_esperado"),
        "baseline_error": baseline,
    }
    metrics_df = scores_df.agg(
        *(
            avg(F.abs(col("log_precio") - pred)).alias(name)
            for name, pred in predictions.items()
        )
    )
    run.publish(**metrics_df.first().asDict())
    return scores_df


def description_tokens() -> Column:
    """Tokenize the full description into distinct words and number patterns.

    Digits are normalized to zero, preserving only the number's format. `1220` and `2440` therefore both indicate
    a board and `3/4` a moulding, while an order number carries no signal.
    """
    text = translate(upper(lower("descripcion")), "123456789", "000000000")
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}+|0+(?:/0+)?"), 0))


def _train_classifier(train_df: DataFrame) -> PipelineModel:
    label_indexer = StringIndexer(
        inputCol="tipo_familia", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not label_indexer.labels:
        return build_constant_model("familia_predicha", "CAST(NULL AS STRING)")
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=2**14, binary=True
        ),
        NaiveBayes(weightCol="count", smoothing=0.01),
        IndexToString(
            inputCol="prediction",
            outputCol="familia_predicha",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def _train_price_model(train_df: DataFrame) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=_PRICE_FEATURES, outputCol="features", numFeatures=2**10
    )
    ridge = LinearRegression(
        weightCol="count",
        predictionCol="log_precio_esperado",
        regParam=0.001,
        solver="normal",
    )
    return Pipeline(stages=[hasher, ridge]).fit(train_df)


def _weighted_mean(value: Column, weight_col: str) -> Column:
    return ratio(F.sum(value * col(weight_col)), F.sum(weight_col))
