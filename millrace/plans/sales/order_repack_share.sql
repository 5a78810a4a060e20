-- uses: line_repack
SELECT id_documento, repacked AS posiciones_repaqueteo_pedido, lines AS posiciones_pedido,
       round(repacked * 100000 // lines * 0.00001, 4)::DECIMAL(25, 4) AS pct_repaqueteo_pedido,
       ['0%', 'Hasta 20%', '20-40%', '40-60%', '60-80%', 'Sobre 80%'][band] AS categoria_repaqueteo_pedido,
       band AS orden_categoria_repaqueteo_pedido
FROM (
    SELECT id_documento, sum(flag_repaqueteo)::BIGINT AS repacked, count(*) AS lines,
           1 + (5 * repacked + lines - 1) // lines AS band
    FROM line_repack GROUP BY id_documento
)
