SELECT matnr AS material,
       coalesce(volum, 0) / coalesce(MAP {'CDM': 1000, 'CM3': 1000000}[voleh], 1)::DOUBLE AS m3_unidad,
       brgew * kilograms AS kg_bruto_unidad, ntgew * kilograms AS kg_neto_unidad
FROM (SELECT *, MAP {'G': 1e-3, 'KG': 1e0, 'TO': 1e3, 'TON': 1e3}[gewei] AS kilograms FROM mara)
