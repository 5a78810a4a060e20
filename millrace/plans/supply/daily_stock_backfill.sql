-- uses: materials_of_interest, material_volume_factors
WITH places AS (
    SELECT matnr, werks, lgort, coalesce(sum(labst), 0) AS today,
           list({posted: budat, net: CASE shkzg WHEN 'S' THEN menge WHEN 'H' THEN -menge END})
               FILTER (budat <= DATE '2026-10-21') AS movements
    FROM (FROM mard UNION ALL BY NAME SELECT DISTINCT * FROM mseg)
    SEMI JOIN materials_of_interest USING (matnr)
    GROUP BY ALL
)
SELECT matnr, werks, lgort, fecha,
       (today - coalesce(list_sum([m.net FOR m IN movements IF m.posted > fecha]), 0))::DECIMAL(25, 3) AS stock,
       stock * m3_por_unidad AS stock_m3
FROM (SELECT *, unnest(generate_series(DATE '2026-01-01', DATE '2026-10-21', INTERVAL 1 DAY))::DATE AS fecha
    FROM places)
LEFT JOIN material_volume_factors ON material = matnr
