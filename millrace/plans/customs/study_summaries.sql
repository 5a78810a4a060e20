-- uses: study_rows
SELECT study,
       MAP {5: 'Destino x año', 1: 'Destino x familia x año', 6: 'Mensual x destino', 13: 'Total x año'}
           [grouping(pais_destino, tipo_familia, anio, calmonth)::INTEGER] AS hoja,
       pais_destino, tipo_familia, anio, calmonth, count(*) AS filas,
       coalesce(fsum(volumen_m3), 0) AS m3, coalesce(fsum(peso_neto), 0) / 1000 AS peso_t,
       coalesce(fsum(us_fob), 0) AS fob_usd,
       coalesce(fsum(us_fob) FILTER (volumen_m3 IS NOT NULL), 0) / nullif(m3, 0) AS fob_m3,
       fob_usd / nullif(fsum(peso_neto), 0) AS fob_kg
FROM study_rows
GROUP BY study,
         GROUPING SETS ((pais_destino, anio), (pais_destino, tipo_familia, anio), (calmonth, pais_destino), (anio))
HAVING (grouping(pais_destino) = 1 OR pais_destino IS NOT NULL)
    AND (grouping(tipo_familia) = 1 OR tipo_familia IS NOT NULL)
