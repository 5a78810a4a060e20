"""Tests for reading sources, publishing results, loading settings and the CLI."""

from __future__ import annotations

import inspect
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, raise_error, struct, when
from pyspark.sql.types import ArrayType, StructType

from millrace import cli
from millrace.jobs import discover_jobs
from millrace.plans import refresh
from millrace.plans.assembly import assemble_replica
from millrace.plans.quality.replica import source_key_audit, source_reference_audit
from millrace.plans.sales.lines import line_closures, line_fulfillment
from millrace.plans.sales.orders import order_partners
from millrace.settings import Places, Settings, load_settings
from millrace.sources.bundles import TableBundle
from millrace.sources.published import PublishedTable
from millrace.sources.schemas import SCHEMAS, SchemaError
from millrace.sources.scratch import create_scratch_folder, materialize_bucketed
from millrace.sources.tables import get_table_locations, read_table, read_tables
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_rows,
    session_options,
    write_tables,
)


def test_read_tables_reports_all_validation_errors_together(spark, empty):
    valid_tables = read_tables(spark, empty, "zrc", "mard", "vbap")
    source = {
        "vttk": f"{empty}/absent.parquet",
        "zrc": valid_tables["zrc"].drop("n3"),
        "mard": valid_tables["mard"].withColumn("labst", col("labst").cast("double")),
        "vbap": valid_tables["vbap"].withColumn(
            "vbep", array(struct(lit("1").alias("etenr")))
        ),
    }
    with pytest.raises(SchemaError) as exc_info:
        read_tables(spark, source, "zrc", "mard", "vbap", "mara", "vttk")
    assert str(exc_info.value).split("; ") == [
        "zrc.n3 is missing",
        "mard.labst is double, expected decimal(15,3)",
        "vbap.vbep.edatu is missing",
        "no location was given for the table mara",
        f"vttk cannot be read from {empty}/absent.parquet (PATH_NOT_FOUND)",
    ]


@pytest.mark.parametrize(
    ("table", "kind"),
    [("mard", "orc"), ("mard", "json"), ("zrc", "csv"), ("mard", "table")],
)
def test_reads_non_parquet_formats_and_catalog_tables(spark, tmp_path, table, kind):
    stock_row = {
        "matnr": "007",
        "labst": Decimal("1.5"),
        "mchb": [{"charg": "L", "clabs": Decimal(2)}],
    }
    replica = write_tables(
        tmp_path, mard=[stock_row], zrc=[{"matnr": "007", "n2": 'a,"b"\nc'}]
    )
    original_df = read_table(spark, replica, table)
    if kind == "table":
        location = "table:stock_view"
        original_df.createOrReplaceTempView("stock_view")
    else:
        location = str(tmp_path / f"copy.{kind}")
        original_df.write.save(location, kind, header=True, escape='"')
    assert collect_rows(read_table(spark, {table: location}, table)) == collect_rows(
        original_df
    )


def test_read_table_ignores_column_case_and_drops_extra_columns(spark):
    flow_df = spark.createDataFrame(
        [tuple("123456X")], "VBELV POSNV VBELN POSNN VBTYP_N VBTYP_V ERDAT".split()
    )
    assert (
        read_table(spark, {"vbfa": flow_df}, "vbfa").columns
        == SCHEMAS["vbfa"].names[:-1]
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = [
            line
            for line in get_physical_plan(line_fulfillment(spark, sample)).splitlines()
            if "FileScan" in line
        ]
    assert all(
        "EqualTo(auart,ZPN)" in scan and "cdpos" not in scan
        for scan in scans
        if "vbak.parquet" in scan
    )
    assert all("In(vbtyp_n, [J,M])" in scan for scan in scans if "vbfa.parquet" in scan)
    assert not any(
        column in scan for scan in scans for column in ("vbep", "zconfol", "created_at")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "stage"
        )


def test_table_replace_is_atomic_and_overwrites_schema(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    first_location = table.locations()["all"]
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).withColumn(
                "id", when(col("id") == 7, raise_error("stopped")).otherwise(1)
            )
        )
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]

    table.replace(
        spark.range(1).select(lit("new").alias("other")), run_date=date(2026, 1, 2)
    )
    assert table.read().first().asDict() == {"other": "new"}
    assert (table.current().facts["rows"], table.current().facts["run_date"]) == (
        1,
        "2026-01-02",
    )
    assert (
        first_location in table.superseded()
        and table.locations()["all"] not in table.superseded()
    )


def test_table_rejects_stale_commit_and_schema_mismatch(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    stale_version = table.current()
    table.put("a", spark.range(1))
    with pytest.raises(FileExistsError):
        table.release(stale_version, {})
    with pytest.raises(SchemaError):
        table.put("b", spark.range(1).toDF("other"))
    assert list(table.current().parts) == ["a"]


def test_bundle_replace_is_atomic(spark, tmp_path):
    bundle = TableBundle(spark, tmp_path)
    bundle.replace({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        bundle.replace(
            {
                "a": spark.range(5),
                "b": spark.range(1).select(raise_error("stopped").cast("long")),
            }
        )
    assert bundle.read("a").count() == 1


def test_refresh_writes_nothing_when_source_schema_is_invalid(spark, empty, tmp_path):
    source = get_table_locations(empty) | {"vttk": spark.range(1)}
    with pytest.raises(SchemaError, match="vttk.tknum"):
        refresh.daily_report_refresh(spark, source, output=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_refresh_resumes_from_failed_report(spark, empty, tmp_path, monkeypatch):
    built_reports, failing_reports = [], {"second"}

    def make_report(name: str) -> refresh.Report:
        def build(tables, settings):
            if name in failing_reports:
                raise OSError("stopped")
            built_reports.append(name)
            return spark.range(4)

        return refresh.Report(name, ("zrc",), build, key="id", measure="id")

    def run_refresh(**options) -> list[str]:
        built_reports.clear()
        totals_df = refresh.daily_report_refresh(
            spark, empty, output=str(tmp_path), **options
        )
        assert collect_by_key(totals_df, "informe", "filas", "claves", "total") == {
            "first": (4, 4, 6),
            "second": (4, 4, 6),
        }
        return sorted(built_reports)

    monkeypatch.setattr(
        refresh, "REPORTS", (make_report("first"), make_report("second"))
    )
    with pytest.raises(OSError, match="stopped"):
        run_refresh()
    failing_reports.clear()
    assert run_refresh() == ["second"]
    assert run_refresh() == []
    assert (
        run_refresh(force=True)
        == run_refresh(settings=Settings(run_date=date(2026, 10, 22)))
        == ["first", "second"]
    )


def test_audits_publish_duplicate_and_orphan_keys(spark, tmp_path):
    descriptions = [{"spras": "S", "maktx": text} for text in ("one", "one", "other")]
    replica = write_tables(
        tmp_path / "in",
        mara=[{"matnr": "M", "makt": descriptions}],
        vbap=[{"vbeln": "1", "posnr": "1", "matnr": "M"}],
    )
    source_key_audit(spark, replica, str(tmp_path))
    source_reference_audit(spark, replica, str(tmp_path))
    duplicates, orphans = (
        PublishedTable(spark, tmp_path / f"source_{kind}_audit")
        for kind in ("key", "reference")
    )
    assert collect_rows(duplicates.read()) == [
        ("makt", '{"matnr":"M","spras":"S"}', 3, True)
    ]
    assert collect_rows(orphans.read()) == [("vbap_vbak", "1", 1)]


def test_assemble_replica_nests_flat_tables_for_downstream_jobs(spark, empty, tmp_path):
    def make_parent_df(name: str, **values) -> DataFrame:
        fields = [
            field
            for field in SCHEMAS[name]
            if not isinstance(field.dataType, ArrayType)
        ]
        return spark.createDataFrame([values], StructType(fields)).drop("cmgst")

    flat_tables = {
        "vbak": make_parent_df("vbak", vbeln="1"),
        "vbap": make_parent_df("vbap", vbeln="1", posnr="10", abgru="20"),
        "vbuk": spark.createDataFrame([("1", "B")], ["VBELN", "CMGST"]),
        "vbpa": spark.createDataFrame(
            [(n, "000000", "WE", "K") for n in "12"],
            ["VBELN", "POSNR", "PARVW", "KUNNR"],
        ),
        "kna1": spark.createDataFrame([("K", "Ferretería")], ["KUNNR", "NAME1"]),
    }
    with pytest.raises(SchemaError, match="vbap.kwmeng is missing"):
        assemble_replica(
            spark, flat_tables | {"vbap": flat_tables["vbap"].drop("kwmeng")}
        )
    for name, df in flat_tables.items():
        df.write.parquet(str(tmp_path / "flat" / f"{name}.parquet"))
    counts = collect_by_key(
        assemble_replica(spark, tmp_path / "flat", str(tmp_path)),
        "lista",
        "filas",
        "anidadas",
    )
    assert (counts["vbpa"], counts["vbkd"]) == ((2, 1), (None, 0))

    nested_source = (
        get_table_locations(empty)
        | TableBundle(spark, tmp_path / "replica").locations()
    )
    assert collect_rows(read_table(spark, nested_source, "vbak"), "cmgst") == [("B",)]
    assert collect_rows(
        order_partners(spark, nested_source), "nombre_destinatario_mercaderia"
    ) == [("Ferretería",)]
    assert collect_rows(
        line_closures(spark, nested_source), "descripcion_motivo_rechazo"
    ) == [("Orden vencida",)]


def test_settings_load_from_toml(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text(
        'run_date = 2026-05-04\nkey_accounts = ["1"]\npositioning_threshold = 0.3\n'
        '[[damage_places]]\nplants = ["P"]\nprefix = "D"\n'
    )
    assert load_settings(str(path), language="E") == replace(
        Settings(
            run_date=date(2026, 5, 4),
            key_accounts=("1",),
            positioning_threshold=Decimal("0.3"),
        ),
        damage_places=(Places(("P",), prefix="D"),),
        language="E",
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"run_day": 1},
        {"key_accounts": "1"},
        {"day_bands": [7, 7]},
        {"run_date": date(2025, 1, 1)},
    ],
)
def test_invalid_settings_are_rejected(mistake):
    with pytest.raises(ValueError, match=next(iter(mistake))):
        load_settings(**mistake)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, job in discover_jobs().items()
        if inspect.getdoc(job).splitlines()[0] not in job_docs
    ] == []


def test_cli_applies_options_and_publishes_results(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    stocked_material = {
        "matnr": "M",
        "mtart": "ROH",
        "marc": [{"werks": "TCDS", "preno": "S"}],
    }
    replica = write_tables(
        tmp_path / "in",
        vbak=[{"vbeln": "1", "erdat": date(2026, 1, 1)}],
        mara=[stocked_material],
    )
    output_args = ["--output", str(tmp_path)]
    cli.main(
        [
            "order_deadlines",
            "--table",
            "vbak",
            f"{replica}/vbak.parquet",
            "--run-date",
            "2026-03-01",
            *output_args,
        ]
    )
    cli.main(
        [
            "stock_family_report",
            "--source",
            replica,
            "--material-type",
            "ROH",
            *output_args,
        ]
    )
    assert "plazo_restante" in capsys.readouterr().out
    assert collect_rows(
        PublishedTable(spark, tmp_path / "order_deadlines").read(), "plazo_restante"
    ) == [(1,)]
    assert collect_rows(
        PublishedTable(spark, tmp_path / "stock_family_report").read(), "material"
    ) == [("M",)]


@pytest.mark.parametrize(
    "arguments",
    [
        "order_deadlines",
        "order_deadlines --source x --force",
        "order_deadlines --source x --run-date yesterday",
        "customs_multi_id_report --source x --brand y",
        "merge_movement_extracts",
        "order_deadlines --source x --table vbakk y",
        "order_deadlines --source x --settings absent.toml",
    ],
)
def test_cli_rejects_missing_or_invalid_options(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_materialize_bucketed_avoids_shuffle_and_leaves_no_catalog_table(spark):
    counts_df = (
        materialize_bucketed(spark.range(100).selectExpr("id div 25 AS key"), "key")
        .groupBy("key")
        .count()
    )
    assert collect_by_key(counts_df, "key", "count") == dict.fromkeys(range(4), 25)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert not spark.catalog.listTables(pattern="millrace_stage*")
