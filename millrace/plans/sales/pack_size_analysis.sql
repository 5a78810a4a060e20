-- uses: quantity_histogram, pack_candidate_coverage
WITH ordered AS (
    SELECT material, sum(posiciones)::BIGINT AS lines,
           last(cantidad ORDER BY posiciones, cantidad) AS usual, max(posiciones) AS usual_lines,
           sum(posiciones * es_multiplo::INTEGER)::BIGINT AS unbroken
    FROM quantity_histogram GROUP BY material
), suggested AS (
    SELECT DISTINCT ON (material) material, paquete_candidato AS size, posiciones_multiplo AS fitting
    FROM pack_candidate_coverage
    WHERE 5 * posiciones_multiplo >= 4 * posiciones
    ORDER BY size DESC
)
SELECT material, lines AS posiciones_evaluadas_material, usual AS cantidad_mas_frecuente,
       round(usual_lines * 100000 // lines * 0.00001, 4)::DECIMAL(25, 4) AS pct_cantidad_mas_frecuente,
       round(unbroken * 100000 // lines * 0.00001, 4)::DECIMAL(25, 4) AS pct_multiplo_paquete_actual,
       size AS paquete_sugerido,
       round(fitting * 100000 // lines * 0.00001, 4)::DECIMAL(25, 4) AS pct_multiplo_paquete_sugerido
FROM ordered LEFT JOIN suggested USING (material)
