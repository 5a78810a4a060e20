-- uses: place_buckets
WITH units AS (
    SELECT matnr, coalesce(COLUMNS('^l.*'), 0)::DECIMAL(25, 3) AS 'un_\0'
    FROM (
        PIVOT (FROM mard LEFT JOIN place_buckets USING (werks, lgort))
        ON bucket IN ('libres_zonatraspaso', 'libres_operaciones', 'logistica_tcds', 'logistica_tcdc', 'logistica_tcd4')
        USING sum(labst) GROUP BY matnr
    )
), volumes AS (
    SELECT matnr AS material, COLUMNS('^un_'),
           round((COLUMNS('^un_(.*)') * 1000)::DECIMAL(20, 0) * unit_volume * 0.001, 3)::DECIMAL(25, 3) AS 'm3_\1'
    FROM (
        SELECT *, coalesce(volum, 0)::DECIMAL(20, 3) * coalesce(MAP {'CDM': 0.001, 'CM3': 0.000001}[voleh], 1.0)
            AS unit_volume
        FROM units LEFT JOIN mara USING (matnr)
    )
)
SELECT *, list_sum([*COLUMNS('^m3_logistica')])::DECIMAL(25, 3) AS m3_disponible_logistica
FROM volumes
