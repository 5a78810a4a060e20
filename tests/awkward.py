"""Generate a random ERP replica from the known edge-case values of each field.

All data is synthetic, including the deliberately malformed dates, numbers and codes.
The value pools are small, so keys collide, ties are common and every branch of every rule is covered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

RUN_DATE = date(2026, 10, 21)


def _parse_decimals(values: str) -> list[Decimal | None]:
    return [*map(Decimal, values.split()), None]


def _dates_from_offsets(*offsets: int) -> list[date]:
    return [RUN_DATE + timedelta(days) for days in offsets]


ORDERS = [f"{number:010d}" for number in range(1, 260)] + [
    "7",
    "007",
    "00000000079",
    " 8",
]
DOCUMENTS = [f"08{number:08d}" for number in range(160)] + ["800000003", "08000000040"]
ITEMS = ["000010", "000010", "000020", "000030", "10", "000000"]
MATERIALS = [f"{number:018d}" for number in range(1, 50)] + [
    "5",
    "\t06 ",
    "000",
    "",
    "ABC-1",
    "Ñ7",
]
CUSTOMERS = [
    "0007000001",
    "0007000002",
    "0007000004",
    *(f"00070001{number:02d}" for number in range(14)),
    "",
    None,
]
PLANTS = [
    "TCDS",
    "TCDS",
    "TCDC",
    "TCDC",
    "TCD4",
    "TCD2",
    "TCP1",
    "TCP5",
    "TCP7",
    "tcds",
]
LOCATIONS = [
    "V001",
    "V001",
    "V004",
    "V111",
    "V112",
    "PPT1",
    "PAP2",
    "A035",
    "PAS2",
    "PLV1",
    "",
    None,
]
BATCHES = ["L1", "L2", "L3", "l1", " ", "", None]
UNITS = [
    "ST",
    "ST",
    "ST",
    "ST",
    "PAK",
    "PAK",
    "M3",
    "DM3",
    "CDM",
    "L",
    "CM3",
    "st",
    None,
]
ATTRIBUTE_NAMES = ["RG_FAMILIA", "RG_SUBFAMILIA", "RG_MARCA", "RG_NIVELRG"]
QUANTITIES = _parse_decimals("1 5 7 10 20 20 36 40 47 60 0.5 2.5 0.001 1000.125 0 -3")
RATIOS = _parse_decimals("1 1 3 7 10 20 20 12.5 0.5 2000 0 -2")
AMOUNTS = _parse_decimals("2864.88 0.01 100 0 -15.5 9999999999.99")
PAST_DATES = _dates_from_offsets(
    -400,
    -294,
    -293,
    -292,
    -200,
    -100,
    -61,
    -60,
    -59,
    -45,
    -30,
    -16,
    -15,
    -8,
    -7,
    -3,
    -1,
    -1,
    0,
)
ALL_DATES = PAST_DATES + _dates_from_offsets(
    1, 7, 8, 15, 16, 30, 31, 45, 46, 60, 61, 150, 300, 359, 360, 361
)
EDGE_CASE_DATES = [date(1, 1, 1), date(9999, 12, 31), date(2108, 2, 28), None, None]
TIMESTAMPS = [
    datetime(2026, 10, 21, tzinfo=UTC) + timedelta(days=days, microseconds=offset)
    for days in (-200, -60, -45, -30, -15, -14, -7, -1, 0, 2)
    for offset in (-1, 0, 1, 7_200_500_000)
]
DATE_STRINGS = [
    *[
        "2026-04-20",
        "2026-04-21",
        "20260510",
        "2026-05-10",
        "2026-05-20",
        "20260523",
        "2026-10-21",
        "20261201",
    ]
    * 3,
    *[
        "2026-02-30",
        "2026-5-1",
        "2026-0510",
        " 2026-05-10",
        "2026-05-10\n",
        "2026-05-10 00:00",
        "2027",
    ],
    *["00000000", "0001-01-01", "99991231", "por definir", "", None],
]
NUMBER_STRINGS = [
    *["12", "1000", "3.5", "2.0005", "530.125", "0.004"] * 3,
    *["0", "-4", "+7.", ".5", "1.5E2", "2e-3", "\xa08.25\t"],
    *["1,5", "12f", "0x1A", "nan", "Infinity", "1e999", "", None],
]
SIZES = [
    *[
        "18MM X 3/4",
        "18mm x 1 1/2",
        "11,5 MM X 2-1/4",
        "9.5MMX2 - 1/8",
        "12\xa0MM\nX\t3",
        "15MM X 2.5",
        "7MM X 1/0",
    ],
    *[
        "7MM X 2-1/0",
        "0MM X 4",
        "1.2.3MM X 11/2",
        "5MM X 2  3/8 Y 6MM X 9",
        "MM X 3",
        "٣MM X 2",
        "10 MM X",
        "",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)

    def random_row(**pools: Sequence | Callable) -> dict:
        return {
            name: pool() if callable(pool) else rng.choice(pool)
            for name, pool in pools.items()
        }

    def array_generator(max_length: int, **pools: Sequence) -> Callable:
        def random_array() -> list | None:
            if rng.random() < 0.05:
                return None
            return [
                random_row(**pools) if rng.random() < 0.97 else None
                for _ in range(rng.randint(0, max_length))
            ]

        return random_array

    def random_table(
        max_rows: int, unique_key: str, **pools: Sequence | Callable
    ) -> list[dict]:
        rows = [random_row(**pools) for _ in range(max_rows)]
        return (
            list(
                {
                    tuple(row[name] for name in unique_key.split()): row for row in rows
                }.values()
            )
            if unique_key
            else rows
        )

    header_items = ["000000"] * 5 + ["000010", "000020", None]
    languages = ["S", "S", "E", "s", None]
    codes = ["70", "20", "57", "1", "01", "15", "19", "84", " 70", "", None]
    attribute_ids = [f"000000080{number}" for number in range(8)]
    values = ["A", "B", "Z", "á", "", None]
    labels = ["MDF", " mdf\xa0", "Recubierto", "Único", "ÚNICO", "\t", None]
    translations = array_generator(9, atwrt=values, spras=languages, texto=labels)
    movements = random_table(
        2500,
        "mblnr zeile",
        mblnr=[str(number) for number in range(900)],
        zeile=["0001", "0002", "1"],
        matnr=[*MATERIALS[5:], "unknown", None],
        werks=PLANTS[:-4] + ["TCP7"],
        lgort=LOCATIONS[:3] + ["V111", "PPT1", None],
        charg=BATCHES,
        bwart=["601", "601", "101"],
        shkzg=["S", "S", "H", "H", "H", "h", "", None],
        menge=QUANTITIES,
        budat=PAST_DATES + _dates_from_offsets(1, 9),
        entered_at=TIMESTAMPS,
    )
    flow_pools = {
        "vbtyp_n": ["J", "J", "J", "M", "M", "M", "O", "N", "j"],
        "posnn": ITEMS,
        "created_at": TIMESTAMPS,
    }
    edge_key = "vbelv posnv vbeln posnn vbtyp_n"
    return {
        "vbak": random_table(
            700,
            "vbeln",
            vbeln=ORDERS,
            auart=["ZPN"] * 12 + ["ZEX", "ZPN ", None],
            vkorg=["CL11"] * 12 + ["CL19", None],
            bstnk=["OC-1", "", None],
            erdat=PAST_DATES,
            gwldt=ALL_DATES + EDGE_CASE_DATES,
            vdatu=ALL_DATES + EDGE_CASE_DATES,
            **dict.fromkeys(("vkgrp", "vtweg", "spart"), codes),
            lifsk=codes + ["", None] * 8,
            cmgst=["A", "B", "D", "b", "", None],
            vbpa=array_generator(
                9,
                posnr=header_items,
                parvw=["WE", "WE", "RE", "RE", "AG", None],
                kunnr=CUSTOMERS,
            ),
            vbkd=array_generator(
                4,
                posnr=header_items,
                bstkd_e=["X", "Y", "", None],
                inco1=["CCR", "CIR", "DAP", "ccr", None],
            ),
            cdpos=array_generator(
                9,
                changenr=["1", "2", "10", None],
                fname=["CMGST", "CMGST", "LIFSK", "LIFSK", "cmgst", None],
                changed_at=TIMESTAMPS[::3] + [None],
                value_new=["B", "B", " B\xa0", "b", "D", "08", " ", "", None],
            ),
        ),
        "vbap": random_table(
            1800,
            "vbeln posnr",
            vbeln=ORDERS,
            posnr=ITEMS,
            matnr=[*MATERIALS, *[MATERIALS[9]] * 25, "unknown", None],
            kwmeng=QUANTITIES,
            vrkme=UNITS + ["ST"] * 8,
            netwr=AMOUNTS,
            abgru=codes + ["", "\t", None] * 5,
            werks=[*PLANTS, None],
            vbep=array_generator(
                4,
                etenr=["0001", "0002", "1", None],
                edatu=PAST_DATES[:4] + EDGE_CASE_DATES,
            ),
        ),
        "vbfa": random_table(
            2200,
            edge_key,
            vbelv=ORDERS,
            posnv=ITEMS,
            vbeln=DOCUMENTS,
            vbtyp_v=["C", "C", None],
            **flow_pools,
        )
        + random_table(
            520,
            edge_key,
            vbelv=DOCUMENTS,
            posnv=ITEMS,
            vbeln=DOCUMENTS + ORDERS[:9],
            vbtyp_v=["J", "M"],
            **flow_pools,
        ),
        "likp_vbrk": random_table(
            400,
            "vbeln",
            vbeln=DOCUMENTS,
            vbtyp=["J", "J", "M", "M", "O"],
            erdat=PAST_DATES,
            wadat_ist=PAST_DATES + _dates_from_offsets(5) + [date(1, 1, 1), None] * 6,
            wbstk=["C", "C", "A", "c", "", None],
            lips=array_generator(7, posnr=[*ITEMS, None], lfimg=QUANTITIES),
            fkart=["ZF01", "ZF02", "ZNC", "ZDEV", "ZDV1", "znc", "", None],
            fkdat=[*PAST_DATES, None, None],
            xblnr=["FE:1", "FE:2", "FE:", "fe:1", "FE: 1", "1", None],
            zconfol=array_generator(
                4,
                tipdoc=["GDE", "FAE", "FMXM", None],
                nfolio=["1", "2", "10", "", None],
            ),
        ),
        "vttk": random_table(
            130,
            "tknum",
            tknum=[str(number) for number in range(200)] + ORDERS[:3],
            erdat=DATE_STRINGS,
            shtyp=["ZCL1", "ZCL1", "ZCL1", "\xa0ZCL1 ", "zcl1", None],
            vsart=["32", "32", "32", "32\t", "01", None],
            signi=["BK1", " bk1", "BK2", "", None],
            vttp=lambda: rng.choice(
                [
                    None,
                    *[rng.choices([*DOCUMENTS, None], k=size) for size in (0, 1, 1, 3)],
                ]
            ),
            vfkp=array_generator(
                5,
                fknum=["1", "2", None],
                fkpos=["1", None],
                fkpty=["ZE18", "ZE18", "ZT01", None],
                tdlnr=CUSTOMERS[-5:],
                netwr=AMOUNTS,
                waers=["CLP", "USD", "clp", None],
            ),
        ),
        "mara": random_table(
            170,
            "matnr",
            matnr=MATERIALS,
            mtart=["Z901", "Z902", "Z903", "Z903", "ROH", None],
            **dict.fromkeys(("meins", "voleh"), UNITS[3:]),
            **dict.fromkeys(
                ("volum", "brgew", "ntgew"),
                _parse_decimals("0.069 0.005 0.5 1.5 69 109800 0 -1"),
            ),
            gewei=["KG", "KG", "G", "TO", "TON", "LB", None],
            makt=array_generator(3, spras=languages, maktx=labels),
            marm=array_generator(
                7, meinh=UNITS[3:] + ["PAK"] * 3, umrez=RATIOS, umren=RATIOS
            ),
            marc=array_generator(
                4,
                werks=PLANTS[:3],
                preno=["P", "S", "D", " D\t", "d", "X", "", None],
                maabc=values,
            ),
            mvke=array_generator(
                4,
                vkorg=["CL11", "CL11", None],
                vtweg=["84", "84", "15"],
                aumng=QUANTITIES,
            ),
            ausp=array_generator(
                9,
                atinn=[*attribute_ids, None],
                klart=["001", "001", "001", "023"],
                atwrt=values,
            ),
            mcha=array_generator(
                8, werks=PLANTS, charg=BATCHES, ersda=PAST_DATES + EDGE_CASE_DATES
            ),
            mch1=array_generator(3, charg=BATCHES, ersda=PAST_DATES + EDGE_CASE_DATES),
        ),
        "mard": random_table(
            330,
            "matnr werks lgort",
            matnr=[*MATERIALS[3:], "unknown"],
            werks=PLANTS,
            lgort=LOCATIONS,
            labst=QUANTITIES,
            mchb=array_generator(
                4,
                charg=BATCHES,
                **dict.fromkeys(
                    ("clabs", "cumlm", "cinsm", "ceinm", "cspem", "cretm"),
                    _parse_decimals("0 0 2.5 -3"),
                ),
            ),
        ),
        "mseg": movements + rng.choices(movements, k=200),
        "zrc": random_table(
            330,
            "",
            matnr=[
                *MATERIALS[:-8],
                *(number.lstrip("0") for number in MATERIALS),
                "unknown",
                None,
            ],
            n2=["MDF", "MDF", " mdf\xa0", "Aglomerado", "Aglomerado", "", None],
            n3=["Recubierto", "Recubierto", "DESNUDO\t", "Único", None],
            n4=["Único", None],
            n5=["Z", "á"],
        ),
        "export_lines": random_table(
            1100,
            "documento_de_ventas posicion_ped_venta",
            documento_de_ventas=ORDERS[:40]
            + [order.lstrip("0") for order in ORDERS]
            + ["999"],
            posicion_ped_venta=["10", "10", "20", "30", "000010"],
            credito=["A", "A", "A", "D", "B", " b\xa0", "", None],
            estado_pos=["PEND", "PEND", "PEND", "pend ", "CUMP", "SOBR", "", None],
            salmer=["N", "N", "N", "N", "N", "S", "\ts", None],
            booking=["BK1", " BK1", "bk1", *["", " ", None] * 4],
            nombre_de_nave=[
                "Camion",
                " CAMION ",
                "Camión",
                "Albatros",
                "Albatros",
                "",
                None,
            ],
            ctd_ped_m3=[
                0.0,
                3.5,
                12.0,
                1.0005,
                2.0005,
                4.612000001,
                1e-7,
                -2.0005,
                float("nan"),
                float("inf"),
                None,
            ],
            vol_producir_m3=NUMBER_STRINGS,
            inic_pl_transporte=DATE_STRINGS,
            fecha_embarque_comprometida=DATE_STRINGS,
            fecha_embarque_minus_10_dias=DATE_STRINGS,
            pais_destino=["PERÚ", "CANADÁ", None],
        ),
        "customs": random_table(
            2500,
            "",
            **dict.fromkeys(
                (
                    "numero_de_aceptacion",
                    "via_de_transporte",
                    "aduana",
                    "partida_arancelaria",
                ),
                values,
            ),
            calmonth=[
                *["202312", "202401", "202402", "202412", "202501", "202502", "202601"]
                * 3,
                *[
                    "190001",
                    "189912",
                    "202313",
                    "202400",
                    "2024-3",
                    " 202401",
                    "202401\n",
                    "",
                    None,
                ],
            ],
            rut=[
                *[
                    "35000101",
                    "35000101.0",
                    "35000101-5",
                    "35000101 ",
                    "35000202",
                    "35000303.0",
                    "35000202.0.0",
                ],
                *[
                    " 35000202",
                    "9.0\n",
                    ".0",
                    " ",
                    "",
                    None,
                    *(f"360000{number}" for number in range(14)),
                ],
            ],
            importador=["OTROS", " otros", "", None] * 180
            + [
                "Maderas Zorvanel",
                "quilbrex ltda",
                "QUILBREX LTDA\t",
                "Ñ",
                "N",
                "A B",
                "A  B",
            ],
            **dict.fromkeys(
                ("marca", "variedad"),
                ["ZORVANEL", "Quilbrex plus", *["", "OTRA", None] * 6],
            ),
            pais_destino=["PERÚ", "PERU", "Zambia", "", None],
            **dict.fromkeys(
                ("tipo_familia", "tipo_subfamilia"), ["MDF", "MOLDURAS", "mdf", None]
            ),
            descripcion=[
                None,
                *SIZES,
                *("MOLDURA " * 400 + size for size in SIZES[:3]),
            ],
            unidad_de_medida=[
                "LF",
                " lf\xa0",
                "PLF",
                "PIE LINEAL",
                "PEI\xa0LIN",
                "PIES LINEALES",
                "CAJA",
                "",
                None,
            ],
            **dict.fromkeys(
                ("cantidad", "peso_neto", "volumen_m3", "us_fob"), NUMBER_STRINGS
            ),
        ),
        "masters": random_table(
            90,
            "tabla codigo",
            tabla=["kna1", "kna1", "lfa1"],
            codigo=CUSTOMERS[:-1],
            **dict.fromkeys(("name1", "mcod2", "sortl"), labels),
            regio=[
                "13",
                "13",
                "SA",
                "05",
                "03",
                "15",
                "20",
                "22",
                "24",
                "5",
                " 13",
                "",
                None,
            ],
        )
        + random_table(
            70,
            "tabla codigo",
            tabla=["tvgrt", "tvtwt", "tspat", "tvlst", "tvagt"],
            codigo=codes[:-1],
            textos=array_generator(3, spras=languages, texto=labels),
        )
        + [
            random_row(tabla=["cabn"], codigo=[code], name1=[name], textos=translations)
            for code, name in zip(attribute_ids, ATTRIBUTE_NAMES * 2, strict=True)
        ][:-1],
    }
