-- uses: open_demand_lines, stock_buckets, material_catalog
WITH lines AS (
    SELECT material, segmento_dias, un_demanda_abierta_total AS need,
           sum(need) OVER (PARTITION BY material ORDER BY segmento_dias) AS need_so_far,
           coalesce(list_sum([*COLUMNS('^un_logistica')]), 0)::DECIMAL(25, 3) AS disponible_estricto,
           coalesce(list_sum([*COLUMNS('^un_(logistica|libres)')]), 0)::DECIMAL(25, 3) AS disponible_amplio
    FROM open_demand_lines LEFT JOIN stock_buckets USING (material)
    WHERE material IS NOT NULL
)
SELECT material, sum(need)::DECIMAL(25, 3) AS demanda, disponible_estricto, disponible_amplio,
       disponible_estricto::DOUBLE / nullif(demanda, 0)::DOUBLE AS cobertura_estricta,
       disponible_amplio::DOUBLE / nullif(demanda, 0)::DOUBLE AS cobertura_amplia,
       min(segmento_dias) FILTER (need_so_far > disponible_amplio) AS segmento_quiebre, horizonte_dias
FROM lines LEFT JOIN material_catalog USING (material)
GROUP BY material, disponible_estricto, disponible_amplio, horizonte_dias
