-- uses: volume_candidates
SELECT matnr AS material,
       max(m3) FILTER (place = 1) AS m3_marm_m3, max(m3) FILTER (place = 2) AS m3_marm_dm3,
       max(m3) FILTER (place = 3) AS m3_marm_cm3, max(m3) FILTER (place = 4) AS m3_mara,
       any_value(m3) FILTER (chosen) AS m3_por_unidad,
       coalesce(any_value(method) FILTER (chosen), 'SIN_CONVERSION') AS metodo_conversion_m3
FROM mara LEFT JOIN volume_candidates USING (matnr)
GROUP BY matnr
