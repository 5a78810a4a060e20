"""Build the library's nested tables from a replica of flat ERP tables.

Run once per replica. Small child tables are denormalized into array columns on the header or material row, so
jobs can read them without a join. Flat tables are unordered, so each array is sorted by its fields; for a
duplicate key, reports that take the first element therefore get the lowest one. The change log `cdpos` must
already include each change's timestamp as `changed_at`.

The number of batches per material is unbounded, so the batch tables stay separate instead of being nested.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType, StructType

from millrace.sources.schemas import BATCH_TABLES, SCHEMAS, SchemaError


@dataclass(frozen=True)
class _NestingSpec:
    """A nested table's parent tables, its key, and the foreign key columns of each child table."""

    parents: tuple[str, ...]
    key: tuple[str, ...]
    children: Mapping[str, tuple[str, ...]]


def _map_child_keys(key: tuple[str, ...], *children: str) -> dict[str, tuple[str, ...]]:
    return dict.fromkeys(children, key)


_ORDER = ("vbeln",)
_LINE = ("vbeln", "posnr")
_MATERIAL = ("matnr",)

_NESTING_SPECS = {
    "vbak": _NestingSpec(
        ("vbak",),
        _ORDER,
        _map_child_keys(_ORDER, "vbpa", "vbkd") | {"cdpos": ("objectid",)},
    ),
    "vbap": _NestingSpec(("vbap",), _LINE, _map_child_keys(_LINE, "vbep")),
    "likp_vbrk": _NestingSpec(
        ("likp", "vbrk"),
        _ORDER,
        _map_child_keys(_ORDER, "lips") | {"zconfol": ("nsap",)},
    ),
    "vttk": _NestingSpec(
        ("vttk",), ("tknum",), {"vttp": ("tknum",), "vfkp": ("rebel",)}
    ),
    "mara": _NestingSpec(
        ("mara",),
        _MATERIAL,
        _map_child_keys(_MATERIAL, "makt", "marm", "marc", "mvke")
        | {"ausp": ("objek",)},
    ),
    **{name: _NestingSpec((name,), (), {}) for name in ("mard", *BATCH_TABLES)},
}

# Fields that the ERP stores in the status table `vbuk` rather than in the document.
_STATUS_FIELDS = {"vbak": "cmgst", "likp_vbrk": "wbstk"}

# The code and text columns of each text table.
_TEXT_TABLES = {
    "tvgrt": ("vkgrp", "bezei"),
    "tvtwt": ("vtweg", "vtext"),
    "tspat": ("spart", "vtext"),
    "tvlst": ("lifsp", "vtext"),
    "tvagt": ("abgru", "bezei"),
}

# Fallback Spanish descriptions of the rejection codes, for replicas without the `tvagt` table.
REJECTION_TEXTS = {
    "70": "Cierre",
    "24": "Cliente no recibe por contingencia",
    "12": "Precio erróneo",
    "17": "Eliminado por cliente",
    "ZD": "Bloqueo posición pedido",
    "50": "Operación por aclarar",
    "22": "Documento ilegible",
    "20": "Orden vencida",
    "13": "Flete erróneo",
    "55": "Falta stock",
    "18": "Embalaje no corresponde",
    "57": "Documento muy antiguo",
    "15": "Producto discontinuado",
    "23": "Documento duplicado",
    "11": "Envío de reemplazo para el cliente",
    "19": "Error en condición de pago",
    "0": "Asignado internamente por el sistema",
    "10": "Pedido de cliente improcedente",
    "14": "Producto sin stock",
    "ZN": "Cambio de material por otro",
    "ZE": "Administrativo",
    "26": "No consolidable",
    "1": "Fecha de entrega demasiado tarde",
    "ZH": "Pedido test",
}

FLAT_TABLES = sorted(
    {
        name
        for spec in _NESTING_SPECS.values()
        for name in (*spec.parents, *spec.children)
    }
    | {*_TEXT_TABLES, "vbuk", "kna1", "lfa1", "cabn", "cawn", "cawnt"}
)


def nest_tables(
    spark: SparkSession, flat_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build every nested table that has a parent in `flat_tables`. A missing child table leaves its array column null."""
    nested_tables = {
        name: _nest_table(name, spec, flat_tables)
        for name, spec in _NESTING_SPECS.items()
        if any(parent in flat_tables for parent in spec.parents)
    }
    return nested_tables | {
        "masters": _build_masters_table(
            {"tvagt": _build_rejection_texts(spark), **flat_tables}
        )
    }


def _nest_table(
    name: str, spec: _NestingSpec, flat_tables: Mapping[str, DataFrame]
) -> DataFrame:
    schema = SCHEMAS[name]
    status_col = _STATUS_FIELDS.get(name)
    parent_dfs = [
        flat_tables[parent] for parent in spec.parents if parent in flat_tables
    ]
    _require_columns(
        name,
        set(schema.names) - {status_col, *spec.children, *BATCH_TABLES},
        *parent_dfs,
    )
    df = _union_with_schema(parent_dfs, schema)
    if status_col and "vbuk" in flat_tables:
        df = _filled(
            df,
            spec.key,
            status_col,
            flat_tables["vbuk"].groupBy(*spec.key).agg(F.max(status_col)),
        )
    for child, child_key in spec.children.items():
        if child in flat_tables:
            child_array = sort_array(
                collect_list(
                    _entry(
                        child, flat_tables[child], schema[child].dataType.elementType
                    )
                )
            )
            df = _filled(
                df,
                spec.key,
                child,
                flat_tables[child].groupBy(*child_key).agg(child_array),
            )
    return df


def _filled(
    df: DataFrame, join_keys: tuple[str, ...], column: str, lookup_df: DataFrame
) -> DataFrame:
    """Populate `column` by left joining a key-value lookup. The join is null-safe because a location may have no code."""
    lookup_keys = [f"_{name}" for name in join_keys]
    join_condition = [
        col(left).eqNullSafe(col(right))
        for left, right in zip(join_keys, lookup_keys, strict=True)
    ]
    return (
        df.drop(column)
        .join(lookup_df.toDF(*lookup_keys, column), join_condition, "left")
        .select(df.columns)
    )


def _entry(name: str, child_df: DataFrame, element_type: DataType) -> Column:
    """Convert a child table row to an array element. The only array of scalars holds delivery numbers."""
    if not isinstance(element_type, StructType):
        return col("vbeln").cast(element_type)
    _require_columns(name, set(element_type.names), child_df)
    return struct(*element_type.names).cast(element_type)


def _build_masters_table(flat_tables: Mapping[str, DataFrame]) -> DataFrame:
    def collect_texts(value: Column, text_col: str) -> Column:
        entry = struct(
            value.cast("string").alias("atwrt"), "spras", col(text_col).alias("texto")
        )
        return sort_array(collect_list(entry)).alias("textos")

    master_dfs = {
        name: flat_tables[name].withColumn("codigo", col(key))
        for name, key in (("kna1", "kunnr"), ("lfa1", "lifnr"))
        if name in flat_tables
    }
    for name, (code_col, text_col) in _TEXT_TABLES.items():
        if name in flat_tables:
            master_dfs[name] = (
                flat_tables[name]
                .groupBy(col(code_col).alias("codigo"))
                .agg(collect_texts(lit(None), text_col))
            )
    if "cabn" in flat_tables:
        master_dfs["cabn"] = flat_tables["cabn"].select(
            col("atinn").alias("codigo"), col("atnam").alias("name1")
        )
        if "cawn" in flat_tables and "cawnt" in flat_tables:
            values_df = (
                flat_tables["cawn"]
                .select("atinn", "atzhl", "atwrt")
                .join(flat_tables["cawnt"], ["atinn", "atzhl"])
            )
            translations_df = values_df.groupBy(col("atinn").alias("codigo")).agg(
                collect_texts(col("atwrt"), "atwtb")
            )
            master_dfs["cabn"] = master_dfs["cabn"].join(
                translations_df, "codigo", "left"
            )
    return _union_with_schema(
        [df.withColumn("tabla", lit(name)) for name, df in master_dfs.items()],
        SCHEMAS["masters"],
    )


def _build_rejection_texts(spark: SparkSession) -> DataFrame:
    text_by_code = map_from_arrays(
        lit(list(REJECTION_TEXTS)), lit(list(REJECTION_TEXTS.values()))
    )
    return spark.range(1).select(
        explode(text_by_code).alias("abgru", "bezei"), lit("S").alias("spras")
    )


def _require_columns(name: str, required_cols: set[str], *dfs: DataFrame) -> None:
    if missing_cols := required_cols - {
        column.lower() for df in dfs for column in df.columns
    }:
        raise SchemaError(
            "; ".join(f"{name}.{field} is missing" for field in sorted(missing_cols))
        )


def _union_with_schema(dfs: list[DataFrame], schema: StructType) -> DataFrame:
    """Cast the DataFrames to `schema` and union them, filling missing columns with null."""

    def align_to_schema(df: DataFrame) -> DataFrame:
        missing_cols = set(schema.names) - set(map(str.lower, df.columns))
        padded_df = df.withColumns(dict.fromkeys(missing_cols, lit(None)))
        return padded_df.select(
            *(
                col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )

    return reduce(DataFrame.union, map(align_to_schema, dfs))
