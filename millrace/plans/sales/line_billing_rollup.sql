WITH later AS (
    SELECT vbelv, posnv, vbeln AS number, fkart, fkdat,
           vbtyp_n = 'M' AS is_invoice, fkart = 'ZNC' AS is_credit, fkart IN ('ZDEV', 'ZDV1') AS is_return
    FROM vbfa JOIN likp_vbrk USING (vbeln)
)
SELECT vbeln AS id_documento, posnr AS posicion,
       listagg(DISTINCT number, ', ' ORDER BY number) FILTER (is_invoice) AS numero_factura,
       listagg(DISTINCT fkart, ', ' ORDER BY fkart) FILTER (is_invoice) AS tipos_factura,
       max(fkdat) FILTER (is_invoice) AS fecha_factura,
       if(fecha_factura IS NULL, 'N', 'S') AS facturado,
       listagg(DISTINCT number, ', ' ORDER BY number) FILTER (is_credit) AS numero_nota_credito,
       max(fkdat) FILTER (is_credit) AS fecha_nota_credito,
       if(fecha_nota_credito IS NULL, 'N', 'S') AS tiene_nota_credito,
       listagg(DISTINCT number, ', ' ORDER BY number) FILTER (is_return) AS numero_devolucion,
       max(fkdat) FILTER (is_return) AS fecha_devolucion,
       if(fecha_devolucion IS NULL, 'N', 'S') AS tiene_devolucion
FROM vbap LEFT JOIN later ON vbelv = vbeln AND posnv = posnr
GROUP BY vbeln, posnr
