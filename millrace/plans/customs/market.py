"""Market-wide analysis of export volumes, prices and exporters."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    desc,
    exp,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    month,
    nullif,
    row_number,
    struct,
    upper,
    year,
)

from millrace.functions.exact import ratio_at_least
from millrace.functions.numbers import MONEY_TYPE, parse_double, ratio, total
from millrace.functions.text import clean_text, trigram_set
from millrace.operators.change_points import with_segments
from millrace.operators.customs import (
    compute_subtotals,
    build_summaries,
    parse_valid_rows,
    strip_float_suffix,
)
from millrace.operators.graphs import group_by_component, node
from millrace.operators.joins import attach, hint_sort_merge
from millrace.operators.running import exact_median
from millrace.operators.similarity import find_similar_pairs
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_table

# Placeholder name that customs uses for undisclosed exporters.
_ANONYMOUS_EXPORTER = "OTROS"
# Columns used to infer an undisclosed exporter, in priority order.
_ATTRIBUTION_COLUMNS = ("marca", "variedad")


def customs_market_summaries(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarise the volume, weight, value and prices of all exports by destination, family, year and month."""
    return build_summaries(
        compute_subtotals(parse_valid_rows(read_table(spark, source, "customs")))
    )


def customs_top_exporters(
    spark: SparkSession, source: TableSource, top: int = 10
) -> DataFrame:
    """Return the top exporters per family and year with their market share. Totals include anonymous exporters."""
    market_key = ["anio", "tipo_familia"]
    sales = (
        parse_valid_rows(read_table(spark, source, "customs"))
        .where(isnotnull("tipo_familia") & (col("us_fob") > 0))
        .groupBy(*market_key, clean_text("rut").alias("rut"))
        .agg(total(col("us_fob").try_cast(MONEY_TYPE), MONEY_TYPE).alias("fob_usd"))
    )
    # Spark applies the top-N limit within each task before the shuffle, so no task receives a whole market.
    rank_window = Window.partitionBy(*market_key).orderBy(
        isnull("rut"), desc("fob_usd"), "rut"
    )
    ranked = sales.withColumn("puesto", row_number().over(rank_window))
    top_exporters = ranked.where((col("puesto") <= top) & isnotnull("rut"))
    totals = sales.groupBy(*market_key).agg(F.sum("fob_usd").alias("market"))
    return top_exporters.join(totals, market_key).select(
        *market_key,
        col("puesto").cast("long"),
        "rut",
        "fob_usd",
        ratio(col("fob_usd"), col("market")).alias("participacion"),
    )


def customs_price_trend(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return monthly price per kg by family and destination, with its trailing 12-month and year-over-year metrics."""
    series_key = ["tipo_familia", "pais_destino"]
    monthly = (
        parse_valid_rows(read_table(spark, source, "customs"))
        .where(isnotnull("tipo_familia") & isnotnull("pais_destino"))
        .where((col("us_fob") > 0) & (col("peso_neto") > 0))
        .groupBy(*series_key, "periodo")
        .agg(F.sum("us_fob").alias("value"), F.sum("peso_neto").alias("weight"))
        .withColumn("month_number", year("periodo") * 12 + month("periodo"))
    )
    month_window = Window.partitionBy(*series_key).orderBy("month_number")
    trailing_price, prior_year_price = (
        ratio(F.sum("value").over(frame), F.sum("weight").over(frame))
        for frame in (
            month_window.rangeBetween(-11, 0),
            month_window.rangeBetween(-12, -12),
        )
    )
    price = ratio(col("value"), col("weight"))
    return monthly.select(
        *series_key,
        "periodo",
        price.alias("fob_kg"),
        trailing_price.alias("fob_kg_12m"),
        ratio(price, prior_year_price).alias("indice_anual"),
    )


def customs_level_shifts(
    spark: SparkSession, source: TableSource, least_noise: float = 0.01
) -> DataFrame:
    """Split each family's monthly reported density and price per kilogram into segments at their change points.

    A density shift indicates a changed weight-to-volume conversion, so volumes are not comparable across it. Each
    month is represented by its median, `nivel` is the geometric mean of a segment's months, and `cambio` is its ratio
    to the previous segment. `least_noise` is the noise floor: relative changes of about that size are never shifts.
    """
    series_key = ["tipo_familia", "medida"]
    weight = col("peso_neto")
    measures = create_map(
        lit("DENSIDAD"),
        ratio(weight, col("volumen_m3")),
        lit("FOB_KG"),
        ratio(col("us_fob"), weight),
    )
    observations = (
        parse_valid_rows(read_table(spark, source, "customs"))
        .where(isnotnull("tipo_familia") & (weight > 0))
        .select("tipo_familia", "periodo", explode(measures).alias("medida", "value"))
        .where((col("value") > 0) & (col("value") < math.inf))
    )
    monthly = exact_median(observations, "value", [*series_key, "periodo"]).withColumn(
        "level", log("median")
    )
    previous_level = lag("nivel").over(
        Window.partitionBy(*series_key).orderBy("segment")
    )
    return (
        with_segments(
            monthly,
            series=series_key,
            order="periodo",
            value="level",
            least_noise=least_noise,
        )
        .groupBy(*series_key, "segment")
        .agg(
            F.min("periodo").alias("desde"),
            F.max("periodo").alias("hasta"),
            count("*").alias("meses"),
            F.sum("count").alias("filas"),
            exp(avg("level")).alias("nivel"),
        )
        .withColumn("cambio", ratio(col("nivel"), previous_level))
        .drop("segment")
    )


def customs_similar_exporter_names(
    spark: SparkSession, source: TableSource, least_similarity: Decimal = Decimal("0.6")
) -> DataFrame:
    """Fuzzy-match each exporter name to a more frequent name of which it may be a misspelling.

    `customs_exporter_groups` treats different spellings as different firms. `nombre_habitual` is the most similar name
    with more declarations, provided their trigram Jaccard similarity is at least `least_similarity`. Punctuation is
    ignored. Ties are broken by higher frequency, then lexicographically.
    """
    name_counts = (
        read_table(spark, source, "customs")
        .groupBy(_exporter_name().alias("nombre"))
        .count()
        .dropna()
    )
    sort_key = struct((-col("count")).alias("rarity"), "nombre").alias("standing")
    names = materialize(
        name_counts.select("*", sort_key, trigram_set("nombre").alias("tokens"))
    )
    canonical_names = names.groupBy("tokens").agg(F.min("standing").alias("leader"))
    candidates = attach(
        find_similar_pairs(names, least_similarity),
        hint_sort_merge(canonical_names),
        tokens="match",
    )
    best_match = F.min(struct(-col("similarity"), "leader", "similarity"))
    return (
        names.join(
            candidates,
            (col("tokens") == col("probe")) & (col("leader") < col("standing")),
            "left",
        )
        .groupBy("nombre", col("count").alias("filas"))
        .agg(
            best_match["leader"]["nombre"].alias("nombre_habitual"),
            best_match["similarity"].alias("similitud"),
        )
    )


def customs_exporter_groups(spark: SparkSession, source: TableSource) -> DataFrame:
    """Group tax ids into firms: the connected components of ids linked by a shared exporter name."""
    return _build_exporter_groups(read_table(spark, source, "customs"))


def customs_anonymous_attribution(
    spark: SparkSession,
    source: TableSource,
    least_rows: int = 3,
    least_share: Decimal = Decimal("0.8"),
) -> DataFrame:
    """Infer the exporter of each declaration without a tax id from its brand, falling back to its variety.

    A brand or variety is attributed to an exporter group if it appears in at least `least_rows` declarations with a tax
    id and the group's share of those is at least `least_share`, which must exceed 0.5. `confianza` is the group's share.
    """
    if 2 * least_share <= 1:
        raise ValueError(
            "least_share must be over a half, or a brand could have two owners"
        )
    customs = read_table(spark, source, "customs")
    groups = _build_exporter_groups(customs).select("rut", "grupo")
    anonymous = customs.where(_tax_id().isNull())
    for col_name in _ATTRIBUTION_COLUMNS:
        value = upper(clean_text(col_name))
        by_tax_id = customs.groupBy(
            value.alias("value"), _tax_id().alias("rut")
        ).count()
        by_group = (
            attach(by_tax_id, groups, "rut", how="inner")
            .groupBy("value", "grupo")
            .agg(F.sum("count").alias("n"))
        )
        top_count = col("leader.n")
        total_count = col("everyone")
        owner = struct(
            "leader.grupo",
            lit(col_name.upper()).alias("criterio"),
            ratio(top_count, total_count).alias("share"),
        )
        owners = (
            by_group.groupBy("value")
            .agg(
                F.max(struct("n", "grupo")).alias("leader"),
                F.sum("n").alias("everyone"),
            )
            .where(
                (total_count >= least_rows)
                & ratio_at_least(top_count, total_count, least_share)
            )
        )
        anonymous = attach(
            anonymous,
            owners.select("value", owner.alias(f"by_{col_name}")),
            value=value,
        )
    owner = coalesce(*(f"by_{col_name}" for col_name in _ATTRIBUTION_COLUMNS))
    return anonymous.select(
        "numero_de_aceptacion",
        "calmonth",
        *_ATTRIBUTION_COLUMNS,
        parse_double(col("us_fob")).alias("us_fob"),
        owner["grupo"].alias("grupo"),
        coalesce(owner["criterio"], lit("SIN_ATRIBUIR")).alias("criterio"),
        owner["share"].alias("confianza"),
    )


def _build_exporter_groups(customs: DataFrame) -> DataFrame:
    tax_id_node = node("R", _tax_id())
    # Give a tax id without a name a self-loop so it is kept as a singleton component.
    edges = (
        customs.select("rut", "importador")
        .distinct()
        .select(
            coalesce(node("N", _exporter_name()), tax_id_node).alias("a"),
            tax_id_node.alias("b"),
        )
        .where(isnotnull("b"))
    )
    return group_by_component(edges, "R", "rut", ruts="R", nombres="N")


def _exporter_name() -> Column:
    return nullif(upper(clean_text("importador")), lit(_ANONYMOUS_EXPORTER))


def _tax_id() -> Column:
    return clean_text(strip_float_suffix("rut"))
