-- uses: dated_lines
WITH days AS (
    SELECT id_documento, posicion, cantidad_venta, fecha_vigencia,
           if(cuenta_clave, fecha_vigencia, fecha_entrega_preferente_efectiva) AS deadline,
           unnest(generate_series(fecha_creacion, DATE '2026-10-21', INTERVAL 1 DAY))::DATE AS today
    FROM dated_lines
), documents AS (
    SELECT vbelv, posnv, vbtyp_n, erdat, wadat_ist, fkdat,
           [item.lfimg FOR item IN lips IF item.posnr = posnn][1] AS units
    FROM vbfa JOIN likp_vbrk USING (vbeln)
), known AS (
    SELECT days.*, coalesce(sum(units) FILTER (vbtyp_n = 'J'), 0) AS delivered,
           max(wadat_ist) FILTER (vbtyp_n = 'J' AND wadat_ist BETWEEN DATE '0001-01-02' AND today) AS shipped,
           bool_or(vbtyp_n = 'M' AND fkdat <= today) AS billed
    FROM days LEFT JOIN documents ON vbelv = id_documento AND posnv = posicion AND erdat <= today
    GROUP BY ALL
), classed AS (
    SELECT *, CASE WHEN billed AND shipped <= deadline
                       THEN if(delivered >= cantidad_venta, 'Cumplido', 'Cumple parcial')
                   WHEN billed AND shipped <= fecha_vigencia THEN 'Cumplido con atraso'
                   WHEN fecha_vigencia < today THEN 'Venta perdida'
                   ELSE if(deadline < today, 'Atrasado en curso', 'Pendiente') END AS outcome,
           today - row_number() OVER (PARTITION BY id_documento, posicion, outcome ORDER BY today)::INTEGER AS run
    FROM known
)
SELECT id_documento, posicion, row_number() OVER (PARTITION BY id_documento, posicion ORDER BY min(today)) AS secuencia,
       outcome AS categoria_cumplimiento, min(today) AS desde, max(today) AS hasta, count(*) AS dias,
       hasta = DATE '2026-10-21' AS es_actual
FROM classed
GROUP BY id_documento, posicion, outcome, run
