"""Evaluate the models on held-out data."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from millrace.models.customs import (
    customs_family_classifier,
    customs_price_model,
    description_tokens,
)
from millrace.models.demand import material_demand_forecast, material_demand_segments
from millrace.models.runs import load_published_model
from millrace.models.shipping import late_shipment_risk
from millrace.sources.published import ReleaseStore
from millrace.sources.tables import read_table
from tests.cases import movement
from tests.support import (
    assert_equals_sql,
    collect_by_key,
    collect_rows,
    run_sql_statement,
    read_stored_rows,
    write_tables,
)

GOODS_ISSUES_SQL = "(SELECT DISTINCT * FROM mseg WHERE bwart = '601' AND shkzg = 'H' AND matnr IS NOT NULL)"


def test_late_shipment_risk_ranks_late_lines_first(spark, sample, tmp_path):
    scores = late_shipment_risk(spark, sample, output=str(tmp_path)).toPandas()
    shipping_status = {
        (row["id_documento"], row["posicion"]): row
        for row in run_sql_statement(sample, "line_shipping_status")
    }
    labels = {}
    for line in run_sql_statement(sample, "dated_lines"):
        key = line["id_documento"], line["posicion"]
        if line["fecha_creacion"] >= date(2026, 7, 1):
            labels[key] = (
                shipping_status[key]["envio_a_tiempo"] != "A tiempo"
                if line["dias_atraso_preferente"] > 0
                else None
            )
    assert scores.set_index(["id_documento", "posicion"])["tarde"].to_dict() == labels
    assert scores["riesgo"].between(0, 1).all()

    late_scores, on_time_scores = (
        scores["riesgo"][scores["tarde"].eq(label)].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2
    assert auc >= 0.65
    reported_auc = (
        ReleaseStore(spark, tmp_path / "late_shipment_risk")
        .current()
        .facts["area_under_roc"]
    )
    assert reported_auc == pytest.approx(auc, abs=0.005)


def test_family_classifier_is_accurate_and_case_insensitive(spark, sample, tmp_path):
    scores = customs_family_classifier(spark, sample, output=str(tmp_path)).toPandas()
    labelled = scores.dropna(subset="tipo_familia")
    accuracy = np.average(
        labelled["tipo_familia"] == labelled["familia_predicha"],
        weights=labelled["filas"],
    )
    assert accuracy >= 0.85
    assert (
        scores["familia_predicha"].notna().all() and scores["tipo_familia"].isna().any()
    )

    model_dir = tmp_path / "customs_family_classifier"
    assert ReleaseStore(spark, model_dir).current().facts["accuracy"] == pytest.approx(
        accuracy
    )
    texts_df = spark.createDataFrame(
        [("Tablero de Partículas",), ("TABLERO DE PARTÍCULAS",)], ["descripcion"]
    )
    predictions_df = load_published_model(spark, model_dir).transform(
        texts_df.withColumn("terms", description_tokens())
    )
    assert collect_rows(predictions_df, "familia_predicha") == [("PB",), ("PB",)]


def test_price_model_halves_mean_baseline_error(spark, sample, tmp_path):
    declarations = run_sql_statement(sample, "customs_typed_load")
    priced_rows = [
        row
        for row in declarations
        if min(row["us_fob"] or 0, row["peso_neto"] or 0) > 0
    ]
    train_labels = [
        math.log(row["us_fob"] / row["peso_neto"])
        for row in priced_rows
        if row["anio"] < 2025
    ]
    scores = customs_price_model(spark, sample, output=str(tmp_path)).toPandas()
    mae = (
        (scores["log_precio"] - scores["log_precio_esperado"]).abs().mean(skipna=False)
    )
    baseline_mae = (scores["log_precio"] - np.mean(train_labels)).abs().mean()

    assert len(scores) == len(priced_rows) - len(train_labels)
    assert mae <= baseline_mae / 2
    metrics = ReleaseStore(spark, tmp_path / "customs_price_model").current().facts
    assert metrics == pytest.approx(
        {"mean_absolute_error": mae, "baseline_error": baseline_mae}
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample, tmp_path):
    forecast_df = material_demand_forecast(spark, sample, output=str(tmp_path))
    weeks_sql = "unnest(generate_series(DATE '2026-09-21', DATE '2026-10-12', INTERVAL 7 DAY))::DATE AS semana"
    demand_sql = f"""
        SELECT matnr, semana,
               coalesce(sum(menge) FILTER (budat - semana BETWEEN 0 AND 6), 0)::DECIMAL(25, 3) AS demanda_real,
               coalesce(sum(menge) FILTER (budat - DATE '2026-09-14' BETWEEN 0 AND 6), 0)::DECIMAL(25, 3) AS ingenuo
        FROM (SELECT *, {weeks_sql} FROM {GOODS_ISSUES_SQL}) GROUP BY ALL HAVING min(budat) < DATE '2026-09-21'
    """
    assert_equals_sql(forecast_df.drop("pronostico"), sample, demand_sql)
    actual, naive, predicted = np.array(
        collect_rows(forecast_df, "demanda_real", "ingenuo", "pronostico"), dtype=float
    ).T
    assert (predicted >= 0).all() and np.abs(actual - predicted).sum() <= 0.9 * np.abs(
        actual - naive
    ).sum()
    metrics = ReleaseStore(spark, tmp_path / "material_demand_forecast").current().facts
    assert metrics["forecast_error"] == pytest.approx(np.abs(actual - predicted).sum())
    assert (
        metrics["bias"] == pytest.approx(predicted.sum() / actual.sum())
        and 0.85 < metrics["bias"] < 1.15
    )

    train_only_df = material_demand_forecast(
        spark, {"mseg": read_table(spark, sample, "mseg").where("budat < '2026-09-21'")}
    )
    columns = ("matnr", "semana", "pronostico")
    assert sorted(collect_rows(train_only_df, *columns)) == sorted(
        collect_rows(forecast_df, *columns)
    )


def test_forecast_trains_on_full_history(spark, tmp_path):
    mondays = [
        date(2026, 9, 14) - timedelta(weeks=weeks_ago) for weeks_ago in range(60)
    ]
    history = {"steady": mondays, "newer": mondays[:30], "long ago": mondays[-1:]}
    goods_issues = [
        movement(day.toordinal(), day, -10, matnr=matnr, bwart="601")
        for matnr in history
        for day in history[matnr]
    ]
    forecast_df = material_demand_forecast(
        spark, write_tables(tmp_path, mseg=goods_issues)
    )
    predictions = collect_by_key(
        forecast_df.where("semana = '2026-09-21'"), "matnr", "pronostico"
    )
    assert predictions["steady"] > predictions["newer"] > predictions["long ago"] > 0
    assert sum(predictions.values()) == pytest.approx(20)


def test_segments_have_low_inertia_and_centroids_are_published(spark, sample, tmp_path):
    segments_df = material_demand_segments(spark, sample, str(tmp_path))
    profiles_sql = f"""
        SELECT matnr, count(*) AS salidas, avg(menge) AS cantidad_media, stddev_pop(menge) / avg(menge) AS variacion
        FROM {GOODS_ISSUES_SQL} WHERE menge > 0 GROUP BY matnr
    """
    assert_equals_sql(segments_df.drop("segmento"), sample, profiles_sql)

    pdf = segments_df.toPandas()
    features = np.column_stack(
        [np.log(pdf["salidas"]), np.log(pdf["cantidad_media"]), pdf["variacion"]]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = pdf["segmento"].to_numpy()
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.45 * (scaled_features**2).sum()
    )

    published_centroids = read_stored_rows(
        ReleaseStore(spark, tmp_path / "material_demand_segments").locations()[
            "centres"
        ]
    )
    assert {
        row["segmento"]: row["log_salidas"] for row in published_centroids
    } == pytest.approx(
        {segment: features[labels == segment, 0].mean() for segment in range(5)}
    )


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (late_shipment_risk, "riesgo"),
        (customs_family_classifier, "familia_predicha"),
        (customs_price_model, "log_precio_esperado"),
        (material_demand_forecast, "pronostico"),
        (material_demand_segments, "segmento"),
    ],
)
def test_models_score_all_edge_case_rows_and_accept_empty_sources(
    spark, awkward, empty, job, answer
):
    predictions = job(spark, awkward).select(answer).toPandas()[answer]
    assert len(predictions) > 0 and predictions.notna().all()
    assert job(spark, empty).count() == 0


def test_models_return_default_predictions_without_training_data(spark, tmp_path):
    replica = write_tables(
        tmp_path,
        vbak=[
            {"vbeln": "1", "auart": "ZPN", "vkorg": "CL11", "erdat": date(2026, 8, 1)}
        ],
        vbap=[{"vbeln": "1", "posnr": "1"}],
        customs=[
            {
                "calmonth": "202601",
                "descripcion": "MDF",
                "us_fob": "5",
                "peso_neto": "2",
            }
        ],
    )
    assert collect_rows(late_shipment_risk(spark, replica), "riesgo") == [(0.5,)]
    assert collect_rows(customs_price_model(spark, replica), "log_precio_esperado") == [
        (0.0,)
    ]
    assert collect_rows(
        customs_family_classifier(spark, replica), "familia_predicha"
    ) == [(None,)]
