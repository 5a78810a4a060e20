-- uses: export_lines_clean, export_line_stage, export_blocked_volume
SELECT vbeln, count(DISTINCT envio_key) FILTER (estado_posicion = 'Enviado') AS n_envios_pedido,
       round((
           coalesce(sum(litres) FILTER (estado_posicion = 'Enviado'), 0) * 100000
           // nullif(sum(litres) FILTER (estado_posicion NOT IN ('Rechazado', 'Sin estado')), 0)
       )::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(25, 4) AS pct_m3_enviado_pedido,
       max(fecha_inicio_viaje) AS ultimo_inicio_viaje_pedido
FROM export_lines_clean
NATURAL JOIN export_line_stage
NATURAL JOIN (SELECT *, (cta_ped_m3_b * 1000)::HUGEINT AS litres FROM export_blocked_volume)
GROUP BY vbeln
