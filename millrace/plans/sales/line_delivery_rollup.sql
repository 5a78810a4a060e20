SELECT line.vbeln AS id_documento, line.posnr AS posicion,
       min(erdat) AS fecha_creacion_entrega,
       max(wadat_ist) FILTER (wadat_ist <> DATE '0001-01-01') AS fecha_envio,
       sum([item.lfimg FOR item IN lips IF item.posnr = posnn][1])::DECIMAL(25, 3) AS cantidad_despachada,
       fecha_envio - fecha_creacion_entrega AS dias_creacion_a_despacho
FROM vbap line
LEFT JOIN (SELECT * FROM vbfa JOIN likp_vbrk USING (vbeln) WHERE vbtyp_n = 'J')
       ON vbelv = line.vbeln AND posnv = line.posnr
GROUP BY line.vbeln, line.posnr
