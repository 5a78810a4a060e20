-- uses: written_days, white_space
WITH trimmed AS (
    SELECT * EXCLUDE (credito, estado_pos, salmer, booking, nombre_de_nave, ctd_ped_m3, vol_producir_m3),
           trim(COLUMNS('^(credito|estado_pos|salmer|booking|nombre_de_nave|.*_m3)$')::VARCHAR, (FROM white_space))
               AS '\0'
    FROM export_lines
)
SELECT documento_de_ventas, posicion_ped_venta,
       lpad(documento_de_ventas, 10, '0') AS vbeln, lpad(posicion_ped_venta, 6, '0') AS posnr,
       closes.day AS fecha_comprometida, opens.day AS fecha_ventana_min, departs.day AS fecha_inicio_viaje,
       (upper(credito) = 'B') IS TRUE AS es_bloqueo_credito, (upper(salmer) = 'S') IS TRUE AS es_enviado,
       (upper(nombre_de_nave) = 'CAMION') IS TRUE AS es_camion, (booking <> '') IS TRUE AS tiene_booking,
       upper(estado_pos) AS estado_pos_norm,
       try_cast(ctd_ped_m3 AS DECIMAL(25, 3)) AS pedido_m3,
       try_cast(regexp_extract(vol_producir_m3, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(25, 3))
           AS producir_m3,
       if(tiene_booking, booking, concat('SIN_BOOKING|', nombre_de_nave, '|', inic_pl_transporte)) AS envio_key
FROM trimmed
JOIN written_days closes ON closes.text = fecha_embarque_comprometida
LEFT JOIN written_days opens ON opens.text = fecha_embarque_minus_10_dias
LEFT JOIN written_days departs ON departs.text = inic_pl_transporte
WHERE closes.day >= DATE '2026-04-21'
