"""Builders for the source rows of hand-written test cases."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

from millrace.settings import DEFAULT_SETTINGS

TODAY = DEFAULT_SETTINGS.run_date
MARCH = date(2026, 3, 1)
KEY_ACCOUNT = DEFAULT_SETTINGS.key_accounts[0]
CAPITAL = {"tabla": "kna1", "codigo": "CAPITAL", "regio": "13"}


class OrderBuilder:
    """Builds source tables for test orders, each named after the scenario it covers."""

    def __init__(self) -> None:
        self.tables = {"vbak": [], "vbap": [], "vbfa": [], "likp_vbrk": []}

    def add(
        self,
        name,
        quantities=(10,),
        material="PLAIN",
        payer="OTHER",
        issued=None,
        delivered=None,
        **header,
    ):
        roles = {"RE": payer, "WE": "CAPITAL"}
        partners = [
            {"posnr": "000000", "parvw": role, "kunnr": customer}
            for role, customer in roles.items()
        ]
        self.tables["vbak"].append(
            {
                "vbeln": name,
                "auart": "ZPN",
                "vkorg": "CL11",
                "erdat": MARCH,
                "vbpa": partners,
                **header,
            }
        )
        for line_number, quantity in enumerate(quantities, start=1):
            line = {
                "matnr": material,
                "kwmeng": Decimal(quantity),
                "vrkme": "ST",
                "netwr": Decimal("2864.88"),
            }
            self.tables["vbap"].append(
                {"vbeln": name, "posnr": str(line_number), **line}
            )
        if issued:
            self.follow(
                name,
                name + "J",
                "J",
                units=delivered or quantities[0],
                wadat_ist=issued,
            )
            self.follow(name, name + "M", "M", fkdat=issued)

    def follow(self, source_doc, name, doc_type, units=None, **fields):
        """Add a follow-on document and link its first item to the first item of `source_doc`."""
        items = [{"posnr": "1", "lfimg": Decimal(units)}] if units else None
        self.tables["likp_vbrk"].append(
            {"vbeln": name, "vbtyp": doc_type, "erdat": MARCH, "lips": items, **fields}
        )
        self.tables["vbfa"].append(make_flow_edge(source_doc, name, doc_type))


def march_date(day: int) -> date:
    return MARCH.replace(day=day)


def make_flow_edge(
    source_doc: str, target_doc: str, target_type: str, **fields
) -> dict:
    return {
        "vbelv": source_doc,
        "posnv": "1",
        "vbeln": target_doc,
        "posnn": "1",
        "vbtyp_n": target_type,
        **fields,
    }


def place(
    material: str, units: int, werks: str = "TCDS", lgort: str | None = "V001", **fields
) -> dict:
    return {
        "matnr": material,
        "werks": werks,
        "lgort": lgort,
        "labst": Decimal(units),
        **fields,
    }


def movement(doc_number: int, posting_date: date, quantity: int, **fields) -> dict:
    return {
        **{
            "mblnr": str(doc_number),
            "zeile": "1",
            "matnr": "M",
            "werks": "TCDS",
            "lgort": "V001",
            "budat": posting_date,
        },
        **{"shkzg": "S" if quantity > 0 else "H", "menge": Decimal(abs(quantity))},
        "entered_at": datetime(2026, 10, 1, tzinfo=UTC),
        **fields,
    }


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build dicts from space-separated column names and tuples. Integers become decimals, like all ERP numbers."""
    return [
        {
            name: Decimal(value) if type(value) is int else value
            for name, value in zip(columns.split(), row, strict=True)
        }
        for row in rows
    ]
