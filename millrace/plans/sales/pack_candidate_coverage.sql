-- uses: board_lines
SELECT material, paquete_candidato, count(*) AS posiciones,
       count(*) FILTER (quantity % paquete_candidato = 0) AS posiciones_multiplo,
       posiciones_multiplo / posiciones AS pct_multiplo
FROM (SELECT *, unnest(generate_series(1, floor(pack)::BIGINT)) AS paquete_candidato FROM board_lines)
GROUP BY material, paquete_candidato
