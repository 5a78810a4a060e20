-- uses: line_transports, written_days
SELECT vbeln, posnr, first(tknum ORDER BY erdat NULLS FIRST, tknum) AS transporte_planificacion,
       min(day) AS fecha_creacion_transporte
FROM line_transports LEFT JOIN written_days ON text = erdat
WHERE by_sea
GROUP BY vbeln, posnr
