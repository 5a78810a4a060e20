-- uses: volume_candidates
SELECT matnr AS material, voleh, own_num / own_den AS m3_nacional, m3 AS m3_exportacion, method AS metodo_conversion_m3,
       m3_nacional / m3 AS razon, (SELECT count(*) FROM vbap WHERE vbap.matnr = volumes.matnr) AS lineas
FROM (
    SELECT *, (coalesce(volum, 0) * 1000)::HUGEINT AS own_num,
           1000 * coalesce(MAP {'CDM': 1000, 'CM3': 1000000}[voleh], 1) AS own_den
    FROM mara JOIN volume_candidates USING (matnr)
    WHERE chosen AND m3 > 0
) volumes
WHERE 2 * own_num * abs(den) NOT BETWEEN abs(num) * own_den AND 4 * abs(num) * own_den
