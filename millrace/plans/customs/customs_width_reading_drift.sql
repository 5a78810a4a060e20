-- uses: sized_declarations
SELECT anio, count(*) AS filas, count(*) FILTER (ancho_pulgadas IS DISTINCT FROM ancho_anterior) AS filas_distintas,
       coalesce(fsum(m3_anterior), 0) AS m3_anterior, coalesce(fsum(m3_geometrico), 0) AS m3_corregido
FROM sized_declarations
WHERE espesor_mm IS NOT NULL
GROUP BY anio
