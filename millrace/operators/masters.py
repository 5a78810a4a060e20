"""Master data lookups for customers, carriers and code descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.functions.lists import lookup_first
from millrace.operators.joins import attach


def select_master_table(masters: DataFrame, table: str, **columns: str) -> DataFrame:
    """Select `codigo` and the given fields from one master table. `columns` maps each alias to its source field."""
    return masters.where(col("tabla") == table).select(
        "codigo", *(col(field).alias(alias) for alias, field in columns.items())
    )


def with_code_text(
    df: DataFrame,
    masters: DataFrame,
    table: str,
    code_col: str,
    text_col: str,
    language: str,
) -> DataFrame:
    """Add `text_col`, the description of `code_col` from `table` in the given language, or null if there is none."""
    descriptions = select_master_table(masters, table, textos="textos").select(
        "codigo", lookup_first("textos", "texto", spras=language).alias(text_col)
    )
    return attach(df, descriptions, codigo=code_col)
