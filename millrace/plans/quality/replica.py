"""Audits for duplicate keys, orphaned foreign keys and invalid dates in the replica."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    xxhash64,
)

from millrace.functions.choices import case_when
from millrace.functions.dates import days_between, month_start
from millrace.functions.lists import size_or_zero
from millrace.functions.numbers import total
from millrace.functions.text import (
    column_as_string,
    document_key,
    normalize_item_number,
)
from millrace.operators.exports import EXPORT_KEY
from millrace.operators.joins import union_by_name
from millrace.operators.masters import select_master_table
from millrace.operators.orders import select_order_headers, clean_guarantee_date
from millrace.operators.transports import loads
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import publish
from millrace.sources.tables import TableSource, Tables, read_table, read_tables

# Nested array column -> (parent table, parent key, fields that should be unique within each array).
_NESTED_TABLE_KEYS = {
    "vbpa": ("vbak", ["vbeln"], ["posnr", "parvw"]),
    "vbkd": ("vbak", ["vbeln"], ["posnr"]),
    "vbep": ("vbap", ["vbeln", "posnr"], ["etenr"]),
    "lips": ("likp_vbrk", ["vbeln"], ["posnr"]),
    "makt": ("mara", ["matnr"], ["spras"]),
    "marm": ("mara", ["matnr"], ["meinh"]),
    "marc": ("mara", ["matnr"], ["werks"]),
    "mvke": ("mara", ["matnr"], ["vkorg", "vtweg"]),
}
_TABLE_KEYS = {"mseg": ["mblnr", "zeile"], "zrc": ["matnr"]}


def source_key_audit(
    spark: SparkSession, source: TableSource, output: str | None = None
) -> DataFrame:
    """Count duplicate and conflicting keys per source, and publish the duplicate keys.

    Reports use the first entry for a duplicate key, so a conflict means they may show the wrong value.
    """
    tables = read_tables(
        spark,
        source,
        *dict.fromkeys(table for table, _, _ in _NESTED_TABLE_KEYS.values()),
        *_TABLE_KEYS,
    )
    candidate_dfs, row_count_dfs = [], []
    for name, (table, parent_key, key) in _NESTED_TABLE_KEYS.items():
        source_label = lit(name).alias("fuente")
        nested_rows = (
            tables[table]
            .where(_may_have_duplicates(name, key))
            .select(*parent_key, inline(name))
        )
        candidate_dfs.append(
            nested_rows.select(
                source_label,
                _as_json(parent_key + key).alias("clave"),
                _row_hash(nested_rows),
            )
        )
        row_count_dfs.append(
            tables[table].agg(
                source_label, total(size_or_zero(name), "long").alias("filas")
            )
        )
    duplicate_dfs = [
        _find_duplicate_keys(union_by_name(candidate_dfs), ["fuente", "clave"])
    ]
    for name, key in _TABLE_KEYS.items():
        table_duplicates = _find_duplicate_keys(
            tables[name].select(*key, _row_hash(tables[name])), key
        )
        duplicate_dfs.append(
            table_duplicates.withColumns(
                {"fuente": lit(name), "clave": _as_json(key)}
            ).drop(*key)
        )
        row_count_dfs.append(
            tables[name].agg(lit(name).alias("fuente"), count("*").alias("filas"))
        )

    duplicate_keys = publish(union_by_name(duplicate_dfs), output, "source_key_audit")
    return (
        union_by_name([*row_count_dfs, duplicate_keys])
        .groupBy("fuente")
        .agg(
            F.sum("filas").alias("filas"),
            (F.sum("filas") - total(col("veces") - 1, "long")).alias("claves"),
            count("veces").alias("claves_repetidas"),
            count_if("en_conflicto").alias("claves_en_conflicto"),
        )
    )


def source_reference_audit(
    spark: SparkSession, source: TableSource, output: str | None = None
) -> DataFrame:
    """Count orphaned foreign keys per referential integrity rule, and publish the orphaned keys."""
    tables = read_tables(
        spark,
        source,
        "vbak",
        "vbap",
        "vbfa",
        "likp_vbrk",
        "vttk",
        "mara",
        "export_lines",
        "masters",
    )
    count_aggregates = count("*").alias("filas"), count_if(isnull("referencia")).alias(
        "nulas"
    )
    key_dfs, row_count_dfs = [], []
    for name, df_pair in _build_foreign_key_checks(tables).items():
        rule_label = lit(name).alias("regla")
        foreign_keys, referenced_keys = (df.toDF("referencia") for df in df_pair)
        key_dfs.append(
            foreign_keys.select(rule_label, "referencia", lit(False).alias("known"))
        )
        key_dfs.append(
            referenced_keys.select(rule_label, "referencia", lit(True).alias("known"))
        )
        row_count_dfs.append(foreign_keys.agg(rule_label, *count_aggregates))

    # Aggregating both sides together avoids a join, and partial aggregation reduces a hot key to one row per task.
    orphaned_keys = (
        union_by_name(key_dfs)
        .where(isnotnull("referencia"))
        .groupBy("regla", "referencia")
        .agg(count("*").alias("huerfanas"), bool_or("known").alias("known"))
        .where(~col("known"))
        .drop("known")
    )
    return (
        union_by_name(
            [*row_count_dfs, publish(orphaned_keys, output, "source_reference_audit")]
        )
        .groupBy("regla")
        .agg(
            *(
                total(name, "long").alias(name)
                for name in ("filas", "nulas", "huerfanas")
            )
        )
    )


def guarantee_date_audit(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count orders by month, sales group and guarantee date validation status."""
    created_date = col("fecha_creacion")
    raw_date = col("fecha_garantia")
    cleaned_date = clean_guarantee_date(settings)
    status = case_when(
        (raw_date.isNull(), "NULA"),
        (cleaned_date.isNull(), "CENTINELA"),
        (raw_date == created_date, "IGUAL_CREACION"),
        (cleaned_date < created_date, "ANTERIOR"),
        (
            days_between(created_date, cleaned_date) > settings.longest_guarantee_days,
            "LEJANA",
        ),
        (cleaned_date != raw_date, "CORREGIDA"),
        otherwise="VALIDA",
    )
    return (
        select_order_headers(read_table(spark, source, "vbak"))
        .groupBy(
            month_start(created_date).alias("mes"),
            col("grupo_vendedores").alias("vkgrp"),
            status.alias("clase"),
        )
        .agg(count("*").alias("pedidos"))
    )


def _may_have_duplicates(array_column: str, key: Sequence[str]) -> Column:
    """Check whether an array has duplicate key hashes, so arrays without any can skip the explode and shuffle."""
    hashes = transform(
        array_column, lambda entry: xxhash64(*(entry[name] for name in key))
    )
    return array_size(array_distinct(hashes)) < array_size(array_column)


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their occurrence count (`veces`) and whether their row hashes differ."""
    has_conflict = F.min("fingerprint") != F.max("fingerprint")
    return (
        df.groupBy(*key)
        .agg(count("*").alias("veces"), has_conflict.alias("en_conflicto"))
        .where(col("veces") > 1)
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash to shuffle in place of the full row. `xxhash64` skips nulls, so null flags are hashed too."""
    return xxhash64(*df.columns, *map(isnull, df.columns)).alias("fingerprint")


def _as_json(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _build_foreign_key_checks(tables: Tables) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Map each rule name to a pair of single-column DataFrames: the foreign keys and the keys they reference."""
    vbak, vbap, vttk, documents = (
        tables[name] for name in ("vbak", "vbap", "vttk", "likp_vbrk")
    )
    export_lines = tables["export_lines"]
    masters = tables["masters"]

    def build_line_key(order: Column | str, item: Column | str) -> Column:
        return concat(document_key(order), lit("/"), normalize_item_number(item))

    return {
        "vbap_vbak": (vbap.select("vbeln"), vbak.select("vbeln")),
        "vbap_mara": (vbap.select("matnr"), tables["mara"].select("matnr")),
        "vbfa_documento": (tables["vbfa"].select("vbeln"), documents.select("vbeln")),
        "vbpa_kna1": (
            vbak.select(explode("vbpa.kunnr")),
            select_master_table(masters, "kna1"),
        ),
        "vfkp_lfa1": (
            vttk.select(explode("vfkp.tdlnr")),
            select_master_table(masters, "lfa1"),
        ),
        "vttp_entrega": (loads(vttk), documents.select(document_key("vbeln"))),
        "export_vbap": (
            export_lines.select(
                build_line_key(
                    *(column_as_string(export_lines, name) for name in EXPORT_KEY)
                )
            ),
            vbap.select(build_line_key("vbeln", "posnr")),
        ),
    }
