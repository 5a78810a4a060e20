-- uses: header_entries
WITH returned AS (
    SELECT invoice.vbeln AS factura, count(DISTINCT note.vbeln) AS devoluciones, max(note.fkdat) AS fecha_devolucion,
           min(list_min([f.nfolio FOR f IN invoice.zconfol IF f.tipdoc = 'FAE'])) AS folio
    FROM likp_vbrk invoice JOIN vbfa ON vbelv = invoice.vbeln JOIN likp_vbrk note ON note.vbeln = vbfa.vbeln
    WHERE invoice.vbtyp = 'M' AND note.fkart IN ('ZDEV', 'ZDV1')
    GROUP BY invoice.vbeln
), traced AS (
    SELECT *, (SELECT min(vbelv) FROM vbfa WHERE vbeln = factura AND vbtyp_v = 'C') AS pedido,
           (SELECT min(vbelv) FROM vbfa WHERE vbeln = factura AND vbtyp_v = 'J') AS entrega
    FROM returned
)
SELECT *, (SELECT bill_to FROM header_entries WHERE id_documento = pedido) AS cliente,
       (SELECT nullif(wadat_ist, DATE '0001-01-01') FROM likp_vbrk WHERE vbeln = entrega AND wbstk = 'C')
           AS fecha_salida,
       (SELECT min(tknum) FROM (SELECT tknum, unnest(vttp) AS listed FROM vttk)
        WHERE lpad(listed, 10, '0') = lpad(entrega, 10, '0')) AS transporte
FROM traced
