-- Each line's base quantity and volume as fractions of whole numbers.
SELECT vbeln AS id_documento, posnr AS posicion, brgew, ntgew,
       MAP {'G': 1, 'KG': 1000, 'TO': 1000000, 'TON': 1000000}[gewei] AS grams,
       (kwmeng * 1000)::HUGEINT * if(usable, unit.umrez * 1000, 1)::HUGEINT AS base_num,
       1000 * if(usable, unit.umren * 1000, 1)::HUGEINT AS base_den,
       base_num * (coalesce(volum, 0) * 1000)::HUGEINT AS m3_num,
       base_den * 1000 * coalesce(MAP {'CDM': 1000, 'CM3': 1000000}[voleh], 1) AS m3_den
FROM (
    SELECT *, [u FOR u IN marm IF u.meinh = vrkme][1] AS unit,
           (unit).umrez IS NOT NULL AND (unit).umren <> 0 AS usable
    FROM vbap LEFT JOIN mara USING (matnr)
)
