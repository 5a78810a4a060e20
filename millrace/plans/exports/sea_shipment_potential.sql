-- uses: export_orders_report, export_lines_clean
WITH lines AS (
    SELECT *, greatest(pedido_m3, 0) AS volume,
           if(estado_posicion = 'Producido', 0, least(greatest(producir_m3, 0), volume)) AS unmade,
           CASE WHEN estado_posicion NOT IN ('Producido', 'En producción', 'Recibido') THEN estado_posicion
                ELSE if(transporte_planificacion IS NULL, 'waiting', 'Envio programado') END AS standing
    FROM export_orders_report JOIN export_lines_clean USING (documento_de_ventas, posicion_ped_venta)
    WHERE NOT es_camion AND estado_posicion <> 'Rechazado'
)
SELECT pais_destino, date_trunc('month', fecha_comprometida)::DATE AS mes, count(*) AS posiciones,
       count(*) FILTER (standing = 'Bloqueo crédito') AS posiciones_bloqueadas,
       sum(if(standing = 'Enviado', volume, 0))::DECIMAL(25, 3) AS m3_enviado,
       sum(if(standing = 'Envio programado', volume, 0))::DECIMAL(25, 3) AS m3_programado,
       sum(if(standing = 'waiting', volume, 0))::DECIMAL(25, 3) AS m3_potencial,
       sum(if(standing = 'waiting', volume - unmade, 0))::DECIMAL(25, 3) AS m3_listo,
       (m3_potencial - m3_listo)::DECIMAL(25, 3) AS m3_por_producir,
       sum(if(standing = 'waiting' AND fecha_comprometida < DATE '2026-10-21', volume, 0))::DECIMAL(25, 3)
           AS m3_vencido,
       floor(m3_listo)::BIGINT // 40 AS contenedores_listos
FROM lines
GROUP BY pais_destino, mes
