"""Transformations shared by all domestic order jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from millrace.operators.demand import is_open, is_unexpired, with_open_demand
from millrace.operators.flow import (
    DELIVERY,
    INVOICE,
    delivery_aggregates,
    filter_edges_by_target_type,
    invoice_date,
    later_documents,
    with_roll_up,
)
from millrace.operators.fulfilment import with_fulfilment
from millrace.operators.joins import attach, semi_join, hint_sort_merge
from millrace.operators.materials import get_modal_levels, with_hierarchy
from millrace.operators.orders import (
    filter_domestic_orders,
    select_order_headers,
    select_order_lines,
    with_deadlines,
    with_routing,
)
from millrace.operators.repack import with_repack
from millrace.operators.units import pack_size, build_unit_conversions, with_measures
from millrace.settings import Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import Tables

# Source tables for order headers, order lines and their downstream documents.
FLOW_SOURCES = ("vbak", "vbap", "vbfa", "likp_vbrk")


@dataclass(frozen=True, eq=False)
class DomesticSales:
    """A set of domestic orders, with methods to build and enrich their order lines."""

    tables: Tables
    settings: Settings
    orders: DataFrame

    @classmethod
    def of(cls, tables: Tables, settings: Settings) -> DomesticSales:
        """Create an instance with all domestic orders in the reporting period and their deadlines."""
        return cls(
            tables,
            settings,
            with_deadlines(
                select_order_headers(filter_domestic_orders(tables["vbak"], settings)),
                settings,
            ),
        )

    def where(self, condition: Column) -> DomesticSales:
        """Filter the orders by a condition on their header or deadline columns."""
        return replace(self, orders=self.orders.where(condition))

    def lines(self) -> DataFrame:
        """Return the order lines joined to their order headers."""
        return attach(
            select_order_lines(self.tables["vbap"]),
            hint_sort_merge(self.orders),
            "id_documento",
            how="inner",
        )

    def later_documents(self) -> DataFrame:
        """Return the documents directly downstream of the order lines."""
        edges = semi_join(
            self.tables["vbfa"], hint_sort_merge(self.orders), id_documento="vbelv"
        )
        return later_documents(edges, self.tables["likp_vbrk"])

    def lines_with_deliveries(self) -> DataFrame:
        """Return the order lines with their delivery dates and delivered quantity."""
        return with_roll_up(
            self.lines(),
            filter_edges_by_target_type(self.later_documents(), DELIVERY),
            *delivery_aggregates(),
        )

    def lines_with_outcome(self, *extra_aggregates: Column) -> DataFrame:
        """Return the order lines with deliveries, invoice date, fulfilment category and any extra document aggregates."""
        downstream_documents = filter_edges_by_target_type(
            self.later_documents(), DELIVERY, INVOICE
        )
        lines = with_roll_up(
            self.lines(),
            downstream_documents,
            *delivery_aggregates(),
            invoice_date(),
            *extra_aggregates,
        )
        return with_fulfilment(lines, self.settings)

    def open_lines(self, *material_metrics: DataFrame) -> DataFrame:
        """Return the open order lines with their urgency and the columns added by `with_measures`."""
        lines = (
            self.where(is_unexpired(self.settings))
            .lines_with_deliveries()
            .where(is_open(self.settings))
        )
        return with_open_demand(
            self.with_measures(lines, *material_metrics), self.settings
        )

    def undelivered_lines(self) -> DataFrame:
        """Return the subset of `open_lines` that has no delivery document."""
        deliveries = (
            filter_edges_by_target_type(self.tables["vbfa"], DELIVERY)
            .select("vbelv", "posnv")
            .distinct()
        )
        unexpired_lines = (
            self.where(is_unexpired(self.settings))
            .lines()
            .withColumn("fecha_envio", lit(None).cast("date"))
        )
        lines = attach(
            unexpired_lines,
            deliveries,
            vbelv="id_documento",
            posnv="posicion",
            how="left_anti",
        )
        return with_open_demand(self.with_measures(lines), self.settings)

    def with_routing(self, lines: DataFrame) -> DataFrame:
        """Add the logistics zone, supplying centre and truck class."""
        return with_routing(lines, self.tables["masters"], self.settings)

    def with_measures(
        self, lines: DataFrame, *material_metrics: DataFrame
    ) -> DataFrame:
        """Add base quantity, volume, weights and any extra per-material metrics with a single join to the lines."""
        materials = build_unit_conversions(self.tables["mara"], self.settings)
        for metrics in material_metrics:
            materials = materials.join(metrics, "material", "full")
        return with_measures(attach(lines, hint_sort_merge(materials), "material"))

    def with_material(self, lines: DataFrame) -> DataFrame:
        """Add measures and hierarchy in one join. The hierarchy may include materials missing from the material master."""
        distinct_materials = materialize(lines.select("material").distinct())
        material_hierarchy = with_hierarchy(
            distinct_materials, get_modal_levels(self.tables["zrc"], distinct_materials)
        )
        materials = material_hierarchy.join(
            hint_sort_merge(build_unit_conversions(self.tables["mara"], self.settings)),
            "material",
            "left",
        )
        return with_measures(attach(lines, hint_sort_merge(materials), "material"))

    def with_repack(self, lines: DataFrame) -> DataFrame:
        """Add columns indicating whether and how each line requires repacking."""
        pack_sizes = self.tables["mara"].select(
            col("matnr").alias("material"), pack_size().alias("unidades_por_paquete")
        )
        materials = with_hierarchy(pack_sizes, get_modal_levels(self.tables["zrc"]))
        return with_repack(
            attach(lines, hint_sort_merge(materials), "material"), self.settings
        )
