"""Required schemas for the source tables, and schema validation.

Names follow the ERP. A child table is nested in its parent's row as an array of structs named after the child.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
DAY = DateType()
INSTANT = TimestampType()
UNITS = DecimalType(15, 3)
AMOUNT = DecimalType(15, 2)


class SchemaError(ValueError):
    """Raised when a table or required column is missing, or a column has an incompatible type."""


def _struct_type(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _struct_array_type(**columns: DataType) -> ArrayType:
    return ArrayType(_struct_type(**columns))


def _all(data_type: DataType, column_names: str) -> dict[str, DataType]:
    return dict.fromkeys(column_names.split(), data_type)


SCHEMAS = {
    # Order headers, with partners, commercial terms and the change log.
    "vbak": _struct_type(
        **_all(TEXT, "vbeln auart vkorg bstnk"),
        **_all(DAY, "erdat gwldt vdatu"),
        **_all(TEXT, "vkgrp vtweg spart lifsk cmgst"),
        vbpa=_struct_array_type(posnr=TEXT, parvw=TEXT, kunnr=TEXT),
        vbkd=_struct_array_type(posnr=TEXT, bstkd_e=TEXT, inco1=TEXT),
        cdpos=_struct_array_type(
            changenr=TEXT, fname=TEXT, changed_at=INSTANT, value_new=TEXT
        ),
    ),
    # Order lines, with schedule lines.
    "vbap": _struct_type(
        **_all(TEXT, "vbeln posnr matnr"),
        kwmeng=UNITS,
        vrkme=TEXT,
        netwr=AMOUNT,
        **_all(TEXT, "abgru werks"),
        vbep=_struct_array_type(etenr=TEXT, edatu=DAY),
    ),
    # Document flow: each row is an edge from a preceding document item to a subsequent one.
    "vbfa": _struct_type(
        **_all(TEXT, "vbelv posnv vbeln posnn vbtyp_n vbtyp_v"), created_at=INSTANT
    ),
    # Deliveries and billing documents, with delivery items and tax folios.
    "likp_vbrk": _struct_type(
        **_all(TEXT, "vbeln vbtyp"),
        **_all(DAY, "erdat wadat_ist"),
        wbstk=TEXT,
        lips=_struct_array_type(posnr=TEXT, lfimg=UNITS),
        fkart=TEXT,
        fkdat=DAY,
        xblnr=TEXT,
        zconfol=_struct_array_type(tipdoc=TEXT, nfolio=TEXT),
    ),
    # Transports, with their deliveries and freight costs.
    "vttk": _struct_type(
        **_all(TEXT, "tknum erdat shtyp vsart signi"),
        vttp=ArrayType(TEXT),
        vfkp=_struct_array_type(
            fknum=TEXT, fkpos=TEXT, fkpty=TEXT, tdlnr=TEXT, netwr=AMOUNT, waers=TEXT
        ),
    ),
    # Materials, with names, units, plant and sales data, attributes and batch dates.
    "mara": _struct_type(
        **_all(TEXT, "matnr mtart meins"),
        volum=UNITS,
        voleh=TEXT,
        **_all(UNITS, "brgew ntgew"),
        gewei=TEXT,
        makt=_struct_array_type(spras=TEXT, maktx=TEXT),
        marm=_struct_array_type(meinh=TEXT, umrez=UNITS, umren=UNITS),
        marc=_struct_array_type(werks=TEXT, preno=TEXT, maabc=TEXT),
        mvke=_struct_array_type(vkorg=TEXT, vtweg=TEXT, aumng=UNITS),
        ausp=_struct_array_type(atinn=TEXT, klart=TEXT, atwrt=TEXT),
        mcha=_struct_array_type(werks=TEXT, charg=TEXT, ersda=DAY),
        mch1=_struct_array_type(charg=TEXT, ersda=DAY),
    ),
    # Stock at the end of the run date, with its batches.
    "mard": _struct_type(
        **_all(TEXT, "matnr werks lgort"),
        labst=UNITS,
        mchb=_struct_array_type(
            charg=TEXT, **_all(UNITS, "clabs cumlm cinsm ceinm cspem cretm")
        ),
    ),
    # Stock movements.
    "mseg": _struct_type(
        **_all(TEXT, "mblnr zeile matnr werks lgort charg bwart shkzg"),
        menge=UNITS,
        budat=DAY,
        entered_at=INSTANT,
    ),
    # Product hierarchy report, with many rows per material.
    "zrc": _struct_type(**_all(TEXT, "matnr n2 n3 n4 n5")),
    # Export order lines as prepared by the sales office.
    "export_lines": _struct_type(
        **_all(
            TEXT,
            "documento_de_ventas posicion_ped_venta credito estado_pos salmer booking nombre_de_nave",
        ),
        ctd_ped_m3=DoubleType(),
        **_all(
            TEXT,
            "vol_producir_m3 inic_pl_transporte fecha_embarque_comprometida fecha_embarque_minus_10_dias",
        ),
    ),
    # Line items of the national export declarations.
    "customs": _struct_type(
        **_all(
            TEXT,
            "numero_de_aceptacion calmonth rut importador marca variedad pais_destino",
        ),
        **_all(TEXT, "tipo_familia tipo_subfamilia partida_arancelaria descripcion"),
        **_all(
            TEXT,
            "cantidad unidad_de_medida peso_neto volumen_m3 us_fob via_de_transporte aduana",
        ),
    ),
    # Customers, carriers, attribute definitions and code descriptions, with `tabla` as the discriminator column.
    "masters": _struct_type(
        **_all(TEXT, "tabla codigo name1 mcod2 sortl regio"),
        textos=_struct_array_type(atwrt=TEXT, spras=TEXT, texto=TEXT),
    ),
    # Production lines, with material type, daily capacity in cubic metres and an active flag.
    "production_lines": _struct_type(
        linea=LongType(), mtart=TEXT, m3_dia=UNITS, activa=BooleanType()
    ),
    # Standalone batch date and batch stock tables, for replicas with too many batches to nest as arrays.
    "mcha": _struct_type(**_all(TEXT, "matnr werks charg"), ersda=DAY),
    "mch1": _struct_type(matnr=TEXT, charg=TEXT, ersda=DAY),
    "mchb": _struct_type(
        **_all(TEXT, "matnr werks lgort charg"),
        **_all(UNITS, "clabs cumlm cinsm ceinm cspem cretm"),
    ),
    # Accounting tables used only for the provision valuation: unit costs by period, and the booked provision.
    "ledger_costs": _struct_type(matnr=TEXT, periodo=DAY, costo_unitario=AMOUNT),
    "booked_provision": _struct_type(
        periodo=DAY, werks=TEXT, motivo=TEXT, importe=AMOUNT
    ),
}

BATCH_TABLES = ("mcha", "mch1", "mchb")

_TEXT_OR_NUMERIC_TYPES = (StringType, NumericType)
_DATE_COMPATIBLE_TYPES = (
    *_TEXT_OR_NUMERIC_TYPES,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# Columns whose type varies between extracts. The operators that read them handle the conversion.
_ACCEPTED_TYPE_OVERRIDES = {
    "export_lines.documento_de_ventas": _TEXT_OR_NUMERIC_TYPES,
    "export_lines.posicion_ped_venta": _TEXT_OR_NUMERIC_TYPES,
    "export_lines.ctd_ped_m3": _TEXT_OR_NUMERIC_TYPES,
    "export_lines.vol_producir_m3": _TEXT_OR_NUMERIC_TYPES,
    "export_lines.inic_pl_transporte": _DATE_COMPATIBLE_TYPES,
    "export_lines.fecha_embarque_comprometida": _DATE_COMPATIBLE_TYPES,
    "export_lines.fecha_embarque_minus_10_dias": _DATE_COMPATIBLE_TYPES,
    "production_lines.linea": _TEXT_OR_NUMERIC_TYPES,
    "vttk.erdat": _DATE_COMPATIBLE_TYPES,
    "customs.calmonth": _TEXT_OR_NUMERIC_TYPES,
    "customs.cantidad": _TEXT_OR_NUMERIC_TYPES,
    "customs.peso_neto": _TEXT_OR_NUMERIC_TYPES,
    "customs.volumen_m3": _TEXT_OR_NUMERIC_TYPES,
    "customs.us_fob": _TEXT_OR_NUMERIC_TYPES,
}

# Entry timestamps, which some replicas lack. Only the streaming jobs and the extract merge use them.
_OPTIONAL_COLUMNS = ("vbfa.created_at", "mseg.entered_at")


def check_schema(table: str, actual: StructType, required: StructType) -> None:
    """Raise `SchemaError` listing all missing columns and type mismatches. Extra columns and name case are ignored."""
    if errors := list(_find_schema_errors(table, actual, required)):
        raise SchemaError("; ".join(errors))


def _find_schema_errors(
    path: str, actual: DataType, required: DataType
) -> Iterator[str]:
    if isinstance(required, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in required:
            if field.name.lower() in actual_types:
                yield from _find_schema_errors(
                    f"{path}.{field.name}",
                    actual_types[field.name.lower()],
                    field.dataType,
                )
            elif f"{path}.{field.name}" not in _OPTIONAL_COLUMNS:
                yield f"{path}.{field.name} is missing"
    elif isinstance(required, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_errors(path, actual.elementType, required.elementType)
    elif not isinstance(actual, _get_accepted_types(path, required)):
        yield f"{path} is {actual.simpleString()}, expected {required.simpleString()}"


def _get_accepted_types(path: str, required: DataType) -> tuple[type, ...]:
    if isinstance(required, DecimalType):
        return DecimalType, IntegralType
    return _ACCEPTED_TYPE_OVERRIDES.get(path, (type(required),))
