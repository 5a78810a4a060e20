"""Configurable business rules that differ between companies or change over time.

Every job takes a `Settings` instance. Override a value with `Settings(run_date=...)`, or put the
overrides in a TOML file and load it with `load_settings`.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, is_dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import Any, get_args, get_origin, get_type_hints
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Places:
    """A filter on plants and storage locations. A location without a code never matches."""

    plants: tuple[str, ...]
    prefix: str = ""
    only: tuple[str, ...] = ()
    excluding: tuple[str, ...] = ()


@dataclass(frozen=True)
class Bucket:
    """A named pool of stock. The name becomes part of the report's column names."""

    name: str
    places: tuple[Places, ...]


@dataclass(frozen=True)
class Zone:
    """A logistics zone and the customer regions in it."""

    name: str
    regions: tuple[str, ...]


@dataclass(frozen=True)
class Centre:
    """A supply centre with its delivery zones, stock buckets, and truck class and capacity."""

    name: str
    zones: tuple[Zone, ...]
    buckets: tuple[Bucket, ...]
    truck_class: str
    truck_m3: int
    truck_kg: int


@dataclass(frozen=True)
class FillRateTarget:
    """The target share of a key account's order lines delivered on time and in full."""

    account: str
    rate: Decimal


@dataclass(frozen=True)
class ObsolescenceStep:
    """The write-off rate applied to the cost of obsolete batches up to `up_to_days` old."""

    up_to_days: int
    rate: Decimal


@dataclass(frozen=True)
class Exporter:
    """The identifiers used to match a company in customs declarations."""

    tax_ids: tuple[str, ...]
    name: str
    brand: str


_FACTORIES = ("TCP1", "TCP5", "TCP7")
_WAREHOUSES = ("TCDS", "TCDC", "TCD2", "TCD4")
_DAMAGE_LOCATIONS = ("V111", "V112")

# The distribution network: regions by zone, zones and warehouse stock by centre, and each centre's truck.
_SUPPLY_CENTRES = (
    Centre(
        name="TCDS",
        zones=(
            Zone("Zona Metropolitana", ("13", "SA")),
            Zone("Zona Centro Norte", ("05", "06", "18")),
        ),
        buckets=(
            Bucket("logistica_tcds", (Places(("TCDS",), excluding=_DAMAGE_LOCATIONS),)),
        ),
        truck_class="21",
        truck_m3=17,
        truck_kg=16000,
    ),
    Centre(
        name="TCDC_TCD4",
        zones=(
            Zone("Zona Norte Chico", ("03", "04")),
            Zone("Zona Norte Grande", ("01", "02", "15", "17")),
            Zone("Zona Centro Sur", ("07", "08", "19", "20", "21")),
            Zone("Zona Sur", ("09", "10", "14", "22", "23")),
            Zone("Zona Austral", ("11", "12", "16", "24")),
        ),
        buckets=(
            Bucket(
                "logistica_tcdc",
                (
                    Places(("TCDC",), excluding=_DAMAGE_LOCATIONS),
                    Places(("TCP7",), only=("V001", "V004")),
                ),
            ),
            Bucket("logistica_tcd4", (Places(("TCD4",), excluding=_DAMAGE_LOCATIONS),)),
        ),
        truck_class="20",
        truck_m3=44,
        truck_kg=28000,
    ),
)


@dataclass(frozen=True)
class Settings:
    """Configuration for one run. Jobs never read the system clock, so the same settings give the same result."""

    # The replica's snapshot date. Orders from this day are incomplete and are excluded from the sales reports.
    run_date: date = date(2026, 10, 21)
    first_day: date = date(2026, 1, 1)
    time_zone: str = "America/Santiago"
    language: str = "S"
    # The ERP stores amounts in this zero-decimal currency divided by 100.
    centless_currency: str = "CLP"

    # Domestic orders.
    order_type: str = "ZPN"
    sales_organisation: str = "CL11"
    key_accounts: tuple[str, ...] = (
        "0007000001",
        "0007000002",
        "0007000003",
        "0007000004",
    )
    fill_rate_targets: tuple[FillRateTarget, ...] = (
        FillRateTarget("0007000001", Decimal("0.70")),
        FillRateTarget("0007000002", Decimal("0.65")),
        FillRateTarget("0007000003", Decimal("0.60")),
        FillRateTarget("0007000004", Decimal("0.75")),
    )
    validity_days: int = 60
    longest_guarantee_days: int = 360
    # Guarantee dates in these years are typos for the previous year.
    mistyped_guarantee_years: tuple[int, ...] = (2027,)
    pickup_incoterms: tuple[str, ...] = ("CCR", "CIR")
    closure_codes: tuple[str, ...] = ("70", "20", "57", "1")
    day_bands: tuple[int, ...] = (7, 15, 30, 45, 60)

    # Materials.
    policy_plant: str = "TCDS"
    minimum_order_channel: str = "84"
    complement_type: str = "Z903"
    finished_types: tuple[str, ...] = ("Z901", "Z902", "Z903")
    # Volume units that domestic reports convert to cubic metres; any other unit is assumed to be cubic metres already.
    # Adding DM3 and L fixes the 1000x overstatement reported by `volume_method_audit`.
    domestic_volume_units: tuple[str, ...] = ("CDM", "CM3")

    # Stock.
    centres: tuple[Centre, ...] = _SUPPLY_CENTRES
    transfer_bucket: Bucket = Bucket(
        "libres_zonatraspaso", (Places(_FACTORIES, prefix="PPT"),)
    )
    operations_bucket: Bucket = Bucket(
        "libres_operaciones", (Places(_FACTORIES, prefix="PAP"),)
    )
    unsellable_plants: tuple[str, ...] = ("TCP1",)
    damage_places: tuple[Places, ...] = (
        Places(_WAREHOUSES + _FACTORIES, only=_DAMAGE_LOCATIONS),
        Places(("TCP1",), only=("A035", "PAS2", "PM31")),
        Places(("TCP5",), only=("A035",)),
        Places(("TCP7",), only=("A035", "PLV1")),
    )
    positioning_threshold: Decimal = Decimal("0.5")
    # Batches older than the last step, or of unknown age, are written off in full.
    obsolescence_steps: tuple[ObsolescenceStep, ...] = (
        ObsolescenceStep(180, Decimal("0.25")),
        ObsolescenceStep(365, Decimal("0.5")),
    )

    # Repacking.
    repack_families: tuple[str, ...] = ("AGLOMERADO", "MDF")
    repack_subfamilies: tuple[str, ...] = ("RECUBIERTO", "DESNUDO")
    repack_exempt_channels: tuple[str, ...] = ("15", "19")
    pack_coverage_target: Decimal = Decimal("0.8")

    # Exports.
    export_months: int = 6
    sea_transport_type: str = "ZCL1"
    sea_transport_mode: str = "32"
    container_m3: int = 40

    # The companies covered by the customs analyses.
    single_id_exporter: Exporter = Exporter(
        ("35000101",), name="ZORVANEL", brand="ZORVANEL"
    )
    multi_id_exporter: Exporter = Exporter(
        ("35000202", "35000303"), name="QUILBREX", brand="QUILBREX"
    )

    # Train/test cutoffs: models are trained on data before these dates and evaluated on the rest.
    risk_training_end: date = date(2026, 7, 1)
    customs_training_end: date = date(2025, 1, 1)

    def __post_init__(self) -> None:
        if self.first_day > self.run_date:
            raise ValueError(
                f"first_day {self.first_day} is after run_date {self.run_date}"
            )
        if not self.day_bands or list(self.day_bands) != sorted(set(self.day_bands)):
            raise ValueError(f"day_bands must rise strictly, got {self.day_bands}")

    @property
    def factory_buckets(self) -> tuple[Bucket, ...]:
        """Buckets of finished or nearly finished stock that has not reached a warehouse."""
        return self.transfer_bucket, self.operations_bucket

    @property
    def logistics_buckets(self) -> tuple[Bucket, ...]:
        """Buckets of stock that is ready to ship."""
        return tuple(bucket for centre in self.centres for bucket in centre.buckets)


DEFAULT_SETTINGS = Settings()


def load_settings(path: str | None = None, **overrides: Any) -> Settings:
    """Load settings from a TOML file, apply `overrides` on top, and use the defaults for the rest.

    If neither sets `run_date`, it defaults to today in the configured time zone.
    """
    values = {}
    if path is not None:
        with open(path, "rb") as file:
            values = tomllib.load(file, parse_float=Decimal)
    values |= overrides
    today = datetime.now(
        ZoneInfo(values.get("time_zone", DEFAULT_SETTINGS.time_zone))
    ).date()
    return _parse_setting(Settings, {"run_date": today} | values, "settings")


def _parse_setting(expected_type: Any, value: Any, field_path: str) -> Any:
    if is_dataclass(expected_type) and isinstance(value, dict):
        field_types = get_type_hints(expected_type)
        if unknown_fields := sorted(value.keys() - field_types.keys()):
            raise ValueError(f"{field_path} has no field {', '.join(unknown_fields)}")
        return expected_type(
            **{
                name: _parse_setting(field_types[name], item, f"{field_path}.{name}")
                for name, item in value.items()
            }
        )
    if get_origin(expected_type) is tuple and isinstance(value, list | tuple):
        return tuple(
            _parse_setting(get_args(expected_type)[0], item, field_path)
            for item in value
        )
    if expected_type is Decimal and isinstance(value, int):
        return Decimal(value)
    if not isinstance(value, get_origin(expected_type) or expected_type):
        raise ValueError(
            f"{field_path} must be a {expected_type.__name__}, got {value!r}"
        )
    return value
