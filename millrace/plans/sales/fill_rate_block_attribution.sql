-- uses: missed_lines, block_intervals
SELECT line.id_documento, posicion, count(DISTINCT fecha) AS dias_plazo,
       count(DISTINCT fecha) FILTER (campo = 'CMGST') AS dias_credito,
       count(DISTINCT fecha) FILTER (campo = 'LIFSK') AS dias_entrega,
       count(DISTINCT fecha) FILTER (campo IS NOT NULL) AS dias_bloqueo
FROM (SELECT *, unnest(generate_series(fecha_creacion, fecha_control, INTERVAL 1 DAY)) AS fecha FROM missed_lines) line
LEFT JOIN block_intervals block
       ON block.id_documento = line.id_documento
      AND fecha >= make_timestamp(epoch_us(fecha_inicio))::DATE
      AND fecha <= coalesce(make_timestamp(epoch_us(fecha_fin))::DATE, DATE '9999-12-31')
GROUP BY ALL
