-- uses: sized_declarations
SELECT tipo_familia, espesor_mm, count(*) AS filas, min(peso_neto / volumen_m3) AS densidad_min,
       median(peso_neto / volumen_m3) AS densidad_mediana, max(peso_neto / volumen_m3) AS densidad_max
FROM sized_declarations
WHERE tipo_familia IS NOT NULL AND peso_neto > 0 AND volumen_m3 > 0
GROUP BY ALL
