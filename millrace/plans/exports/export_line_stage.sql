-- uses: matched_export_lines, white_space
SELECT documento_de_ventas, posicion_ped_venta, reason AS motivo_rechazo_vbap,
       CASE WHEN reason IS NOT NULL AND NOT es_bloqueo_credito THEN 'Rechazado'
            WHEN es_enviado THEN 'Enviado'
            WHEN tiene_booking THEN 'Envio programado'
            WHEN es_bloqueo_credito THEN 'Bloqueo crédito'
            WHEN producir_m3 = 0 OR estado_pos_norm IN ('CUMP', 'SOBR') THEN 'Producido'
            WHEN estado_pos_norm IS DISTINCT FROM 'PEND' OR pedido_m3 + producir_m3 IS NULL THEN 'Sin estado'
            ELSE if(pedido_m3 > producir_m3, 'En producción', 'Recibido') END AS estado_posicion
FROM (SELECT *, nullif(trim(abgru, (FROM white_space)), '') AS reason FROM matched_export_lines)
