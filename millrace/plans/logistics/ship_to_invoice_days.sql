-- uses: confirmed_goods_issue
SELECT entrega, fecha_salida, count(DISTINCT vbeln) AS facturas, min(fkdat) AS fecha_factura,
       fecha_factura - fecha_salida AS dias
FROM confirmed_goods_issue
LEFT JOIN (FROM vbfa JOIN likp_vbrk USING (vbeln) WHERE vbtyp_n = 'M') ON vbelv = entrega
WHERE fecha_salida IS NOT NULL
GROUP BY entrega, fecha_salida
