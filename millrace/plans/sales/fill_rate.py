"""Fill rate metrics for domestic orders and root cause analysis of missed lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from millrace.functions.choices import decode, case_when
from millrace.functions.dates import day, days_between, month_start
from millrace.functions.numbers import MONEY_TYPE, clamp, or_zero, ratio, total
from millrace.operators.blocks import (
    CREDIT_FIELD,
    DELIVERY_FIELD,
    count_blocked_days,
    with_blocks,
)
from millrace.operators.flow import DELIVERY, confirmed_issue_date
from millrace.operators.fulfilment import FULFILLED, PENDING, has_outcome, outcome_as_of
from millrace.operators.joins import attach, union_by_name
from millrace.operators.movements import build_stock_deltas, with_closing_stock
from millrace.operators.orders import LINE_KEY
from millrace.operators.stock import is_in_buckets
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_tables


def fill_rate_monthly(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of due lines fulfilled on time and in full, by count and value, per month and key account."""
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    ordered_value = total("valor_neto_clp", MONEY_TYPE)
    fulfilled_value = total(
        when(has_outcome(FULFILLED), col("valor_neto_clp")), MONEY_TYPE
    )
    return (
        _get_due_lines(sales)
        .groupBy(*_month_and_customer())
        .agg(
            *_fill_rate_aggregates("fill_rate_lineas"),
            ordered_value.alias("valor_clp"),
            fulfilled_value.alias("valor_cumplido_clp"),
            ratio(fulfilled_value, ordered_value).alias("fill_rate_valor"),
        )
    )


def key_account_target_scorecard(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each key account's monthly and cumulative fill rate with its target and track its streak of misses.

    `lineas_faltantes` is the number of additional fulfilled lines needed to meet the month's target. A month with no
    due lines neither extends nor resets a streak. Accounts with no target in the settings are excluded.
    """
    targets = {target.account: target.rate for target in settings.fill_rate_targets}
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    key_account_sales = sales.where(
        col("cuenta_clave") & col("codigo_responsable_factura").isin(*targets)
    )
    monthly = (
        _get_due_lines(key_account_sales)
        .groupBy(*_month_and_customer())
        .agg(*_fill_rate_aggregates("fill_rate_lineas"))
    )

    target = decode(col("cliente"), targets).cast("decimal(10,9)")
    shortfall = greatest(ceil(target * col("lineas")) - col("cumplidas"), lit(0)).cast(
        "long"
    )
    customer_window = Window.partitionBy("cliente").orderBy("mes")
    cumulative_rate = ratio(
        F.sum("cumplidas").over(customer_window), F.sum("lineas").over(customer_window)
    )
    last_on_target_index = or_zero(
        F.max(when(shortfall == 0, col("number"))).over(customer_window)
    )
    return monthly.withColumn("number", count("*").over(customer_window)).select(
        "mes",
        "cliente",
        target.cast("double").alias("meta"),
        "lineas",
        "cumplidas",
        "fill_rate_lineas",
        (col("fill_rate_lineas") - target).alias("brecha"),
        shortfall.alias("lineas_faltantes"),
        (shortfall == 0).alias("cumple_meta"),
        cumulative_rate.alias("fill_rate_acumulado"),
        (cumulative_rate - target).alias("brecha_acumulada"),
        (col("number") - last_on_target_index).alias("meses_bajo_meta"),
    )


def fill_rate_confirmed_issue(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how line outcomes and the fill rate change when only confirmed goods issues count as shipped.

    The standard reports treat a planned goods issue date as a shipment. Here each line is reclassified using only its
    confirmed deliveries, which can worsen its outcome or, if the planned delivery was the late one, improve it.
    Returns one row per month, customer and pair of outcomes; both rates are computed per month and customer.
    """
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    issue_date = when(
        (col("vbtyp_n") == DELIVERY) & (col("vbtyp") == DELIVERY),
        confirmed_issue_date(),
    )
    confirmed_aggregates = F.max(issue_date).alias("left_on"), F.sum(
        when(issue_date.isNotNull(), col("lfimg"))
    ).alias("left")
    due_count = col("lineas_vencidas")

    def compute_fill_rate(outcome_column: str) -> Column:
        month_customer_window = Window.partitionBy("mes", "cliente")
        fulfilled_count = when(col(outcome_column) == FULFILLED, due_count).otherwise(0)
        return ratio(
            F.sum(fulfilled_count).over(month_customer_window),
            F.sum(due_count).over(month_customer_window),
        )

    return (
        sales.lines_with_outcome(*confirmed_aggregates)
        .withColumns(
            {"fecha_envio": col("left_on"), "cantidad_despachada": col("left")}
        )
        .groupBy(
            *_month_and_customer(),
            col("categoria_cumplimiento").alias("categoria_informada"),
            outcome_as_of(day(settings.run_date)).alias("categoria_confirmada"),
        )
        .agg(
            count("*").alias("lineas"),
            count_if(col("fecha_limite") < day(settings.run_date)).alias(
                "lineas_vencidas"
            ),
            total("valor_neto_clp", MONEY_TYPE).alias("valor_clp"),
        )
        .withColumn("fill_rate_informado", compute_fill_rate("categoria_informada"))
        .withColumn("fill_rate_confirmado", compute_fill_rate("categoria_confirmada"))
    )


def fill_rate_repack_effect(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare fill rate and average days to ship between whole-pack lines and lines that need repacking."""
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "zrc"), settings
    )
    return (
        sales.with_repack(_get_due_lines(sales))
        .where(col("aplica_repaqueteo") == "S")
        .groupBy("tipo_cantidad_vs_paquete", "cuenta_clave")
        .agg(
            *_fill_rate_aggregates("fill_rate"),
            avg(days_between("fecha_creacion", "fecha_envio")).alias(
                "dias_envio_medio"
            ),
        )
    )


def fill_rate_block_attribution(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each missed line, count the days its order was blocked between creation and the deadline."""
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    start_date = col("fecha_creacion")
    end_date = _clamped_deadline(settings)
    day_counts = {
        "dias_plazo": days_between(start_date, end_date) + 1,
        "dias_credito": count_blocked_days(start_date, end_date, CREDIT_FIELD),
        "dias_entrega": count_blocked_days(start_date, end_date, DELIVERY_FIELD),
        "dias_bloqueo": count_blocked_days(
            start_date, end_date, CREDIT_FIELD, DELIVERY_FIELD
        ),
    }
    return _get_missed_lines(
        replace(sales, orders=with_blocks(sales.orders).withColumns(day_counts))
    ).select(*LINE_KEY, *day_counts)


def fill_rate_root_cause(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each missed line by stock availability on its deadline: in a warehouse, at a factory or out of stock."""
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "mard", "mseg"), settings
    )
    missed_lines = materialize(
        sales.with_measures(_get_missed_lines(sales)).select(
            *LINE_KEY,
            "material",
            "cantidad_base",
            _clamped_deadline(settings).alias("fecha_control"),
        )
    )
    stock_at_deadline = _get_stock_as_of(
        missed_lines.select(
            col("material").alias("matnr"), col("fecha_control").alias("hasta")
        ),
        sales,
    )
    warehouse_stock = or_zero("stock_logistica")
    factory_stock = or_zero("stock_produccion")
    required_qty = col("cantidad_base")
    cause = case_when(
        (isnull("material") | required_qty.isNull(), "SIN_DATOS"),
        (warehouse_stock >= required_qty, "CON_STOCK"),
        (warehouse_stock + factory_stock >= required_qty, "ESTADO_NO_DISPONIBLE"),
        otherwise="SIN_STOCK",
    )
    return attach(
        missed_lines, stock_at_deadline, matnr="material", hasta="fecha_control"
    ).select(
        *LINE_KEY,
        "fecha_control",
        warehouse_stock.alias("stock_logistica"),
        factory_stock.alias("stock_produccion"),
        cause.alias("causa"),
    )


def _get_stock_as_of(lookup_keys: DataFrame, sales: DomesticSales) -> DataFrame:
    """Return the warehouse and factory stock for each (`matnr`, `hasta`) pair in `lookup_keys`.

    The lookup keys are unioned with the stock deltas as rows with no quantity, so balances are computed only for
    dates with a movement or a lookup, not for every calendar day.
    """
    settings = sales.settings
    is_warehouse = is_in_buckets(settings.logistics_buckets)
    mard, mseg = (
        sales.tables[name].where(is_warehouse | is_in_buckets(settings.factory_buckets))
        for name in ("mard", "mseg")
    )
    deltas = build_stock_deltas(
        mard, mseg, ["matnr", is_warehouse.alias("ready")], settings
    )
    stock_conditions = {
        "stock_logistica": col("ready"),
        "stock_produccion": ~col("ready"),
    }
    daily_deltas = (
        union_by_name([deltas, lookup_keys.withColumn("asked", lit(True))])
        .groupBy("matnr", "hasta")
        .agg(
            *(
                F.sum(when(condition, col("cantidad"))).alias(name)
                for name, condition in stock_conditions.items()
            ),
            bool_or("asked").alias("asked"),
        )
    )
    return with_closing_stock(
        daily_deltas, ["matnr"], {name: name for name in stock_conditions}
    ).where("asked")


def _month_and_customer() -> list[Column]:
    customer = when(col("cuenta_clave"), col("codigo_responsable_factura")).otherwise(
        "OTROS"
    )
    return [month_start("fecha_creacion").alias("mes"), customer.alias("cliente")]


def _get_due_lines(sales: DomesticSales) -> DataFrame:
    return sales.where(
        col("fecha_limite") < day(sales.settings.run_date)
    ).lines_with_outcome()


def _get_missed_lines(sales: DomesticSales) -> DataFrame:
    return sales.lines_with_outcome().where(~has_outcome(FULFILLED, PENDING))


def _clamped_deadline(settings: Settings) -> Column:
    """Return the deadline clamped between the order's creation date and the run date."""
    return clamp(col("fecha_limite"), col("fecha_creacion"), day(settings.run_date))


def _fill_rate_aggregates(rate_alias: str) -> list[Column]:
    line_count = count("*")
    fulfilled_count = count_if(has_outcome(FULFILLED))
    return [
        line_count.alias("lineas"),
        fulfilled_count.alias("cumplidas"),
        ratio(fulfilled_count, line_count).alias(rate_alias),
    ]
