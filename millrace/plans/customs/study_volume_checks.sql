-- uses: study_rows
SELECT study, 'Validacion m3' AS hoja, anio, count(*) AS filas,
       coalesce(fsum(volumen_m3), 0) AS m3_reportado, fsum(box) AS m3_geometrico,
       coalesce(fsum(peso_neto), 0) / 1000 AS peso_t,
       fsum(box) / nullif(m3_reportado, 0) AS geo_vs_reportado,
       coalesce(fsum(peso_neto), 0) / fsum(box) AS densidad_implicita_geo_kg_m3
FROM study_rows
WHERE box IS NOT NULL
GROUP BY study, anio
