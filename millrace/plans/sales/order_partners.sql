-- uses: header_entries, order_deadlines
SELECT id_documento,
       ship_to AS codigo_destinatario_mercaderia, receiver.name1 AS nombre_destinatario_mercaderia,
       receiver.mcod2 AS mcod2_destinatario_mercaderia, receiver.sortl AS sortl_destinatario_mercaderia,
       receiver.regio AS region,
       bill_to AS codigo_responsable_factura, payer.name1 AS nombre_responsable_factura,
       CASE WHEN cuenta_clave THEN 'F' END AS cliente_fillrate
FROM header_entries
JOIN order_deadlines USING (id_documento)
LEFT JOIN masters receiver ON receiver.tabla = 'kna1' AND receiver.codigo = ship_to
LEFT JOIN masters payer ON payer.tabla = 'kna1' AND payer.codigo = bill_to
