-- uses: line_delivery_rollup, code_texts
SELECT id_documento, posicion,
       coalesce(texto, abgru) AS descripcion_motivo_rechazo,
       if(abgru IN ('70', '20', '57', '1'), 'S', 'N') AS pedido_cerrado,
       CASE WHEN pedido_cerrado = 'N' THEN NULL
            WHEN fecha_envio IS NULL THEN 'Cerrado sin despacho'
            ELSE 'Cerrado con despacho ' || if(coalesce(cantidad_despachada, 0) >= kwmeng, 'completo', 'parcial')
       END AS categoria_cierre
FROM vbap
JOIN line_delivery_rollup ON id_documento = vbeln AND posicion = posnr
LEFT JOIN code_texts ON tabla = 'tvagt' AND codigo = abgru
