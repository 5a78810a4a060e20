-- uses: matched_export_lines, volume_candidates
WITH units AS (
    SELECT *, [u FOR u IN marm IF u.meinh = vrkme][1] AS unit, (kwmeng * 1000)::HUGEINT * num * 10 AS scaled
    FROM matched_export_lines LEFT JOIN mara USING (matnr) LEFT JOIN (FROM volume_candidates WHERE chosen) USING (matnr)
), volumes AS (
    SELECT *, coalesce(
               scaled * (unit.umrez * 1000)::HUGEINT // nullif(den * (unit.umren * 1000)::HUGEINT, 0),
               CASE WHEN vrkme = meins THEN scaled // den END
           ) AS ten_thousandths
    FROM units
)
SELECT documento_de_ventas, posicion_ped_venta,
       if(es_bloqueo_credito, round(ten_thousandths::DECIMAL(30, 0) * 0.0001, 3), pedido_m3)::DECIMAL(25, 3)
           AS cta_ped_m3_b,
       if(es_bloqueo_credito, if(in_erp, if(cta_ped_m3_b IS NULL, 'SIN_CONVERSION', method), 'SIN_POSICION_VBAP'),
          'ORIGINAL')
           AS origen_m3_b
FROM volumes
