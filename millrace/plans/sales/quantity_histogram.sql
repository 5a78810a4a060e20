-- uses: board_lines
SELECT material, pack AS unidades_por_paquete, quantity AS cantidad, count(*) AS posiciones,
       quantity % pack = 0 AS es_multiplo
FROM board_lines
GROUP BY material, pack, quantity
