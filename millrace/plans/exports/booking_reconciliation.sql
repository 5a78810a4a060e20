-- uses: line_transports, white_space
SELECT documento_de_ventas, posicion_ped_venta, booking_norm, count(DISTINCT carried) AS bookings_transporte,
       CASE WHEN bookings_transporte = 0 THEN if(booking_norm IS NULL, 'SIN_BOOKING', 'SOLO_PEDIDO')
            WHEN booking_norm IS NULL THEN 'SOLO_TRANSPORTE'
            ELSE if(list_contains(list(carried), booking_norm), 'COINCIDE', 'DIFIERE') END AS resultado
FROM (SELECT *, nullif(upper(trim(booking, (FROM white_space))), '') AS booking_norm FROM export_lines)
LEFT JOIN line_transports
       ON by_sea AND vbeln = lpad(documento_de_ventas, 10, '0') AND posnr = lpad(posicion_ped_venta, 6, '0')
GROUP BY documento_de_ventas, posicion_ped_venta, booking_norm
