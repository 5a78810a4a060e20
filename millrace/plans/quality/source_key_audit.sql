WITH entries(fuente, key, content) AS (
    SELECT 'vbpa', [vbeln, posnr, parvw], to_json(e) FROM (SELECT vbeln, unnest(vbpa, max_depth := 2) FROM vbak) e
    UNION ALL
    SELECT 'vbkd', [vbeln, posnr], to_json(e) FROM (SELECT vbeln, unnest(vbkd, max_depth := 2) FROM vbak) e
    UNION ALL
    SELECT 'vbep', [vbeln, posnr, etenr], to_json(e)
    FROM (SELECT vbeln, posnr, unnest(vbep, max_depth := 2) FROM vbap) e
    UNION ALL
    SELECT 'lips', [vbeln, posnr], to_json(e) FROM (SELECT vbeln, unnest(lips, max_depth := 2) FROM likp_vbrk) e
    UNION ALL
    SELECT 'makt', [matnr, spras], to_json(e) FROM (SELECT matnr, unnest(makt, max_depth := 2) FROM mara) e
    UNION ALL
    SELECT 'marm', [matnr, meinh], to_json(e) FROM (SELECT matnr, unnest(marm, max_depth := 2) FROM mara) e
    UNION ALL
    SELECT 'marc', [matnr, werks], to_json(e) FROM (SELECT matnr, unnest(marc, max_depth := 2) FROM mara) e
    UNION ALL
    SELECT 'mvke', [matnr, vkorg, vtweg], to_json(e) FROM (SELECT matnr, unnest(mvke, max_depth := 2) FROM mara) e
    UNION ALL
    SELECT 'mseg', [mblnr, zeile], to_json(mseg) FROM mseg
    UNION ALL
    SELECT 'zrc', [matnr], to_json(zrc) FROM zrc
)
SELECT fuente, coalesce(sum(copies), 0)::BIGINT AS filas, count(copies) AS claves,
       count(*) FILTER (copies > 1) AS claves_repetidas, count(*) FILTER (variants > 1) AS claves_en_conflicto
FROM unnest(['vbpa', 'vbkd', 'vbep', 'lips', 'makt', 'marm', 'marc', 'mvke', 'mseg', 'zrc']) sources(fuente)
LEFT JOIN (
    SELECT fuente, count(*) AS copies, count(DISTINCT content) AS variants FROM entries GROUP BY fuente, key
) USING (fuente)
GROUP BY fuente
