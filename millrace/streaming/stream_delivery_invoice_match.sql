SELECT delivery.vbelv AS id_documento, delivery.posnv AS posicion,
       delivery.vbeln AS entrega, delivery.posnn AS posicion_entrega,
       invoice.vbeln AS factura, invoice.posnn AS posicion_factura,
       (epoch_us(invoice.created_at) - epoch_us(delivery.created_at)) // 1000000 AS segundos
FROM vbfa delivery JOIN vbfa invoice ON invoice.vbelv = delivery.vbeln AND invoice.posnv = delivery.posnn
WHERE delivery.vbtyp_n = 'J' AND invoice.vbtyp_n = 'M'
  AND epoch_us(invoice.created_at) - epoch_us(delivery.created_at) BETWEEN 0 AND 720 * 3600000000
