-- uses: open_demand_lines, exact_line_measures
-- A material's lines are brought to their least common denominator and added as whole numbers.
WITH lines AS (
    SELECT * FROM open_demand_lines JOIN exact_line_measures USING (id_documento, posicion)
), denominators AS (
    SELECT material, list_reduce(list(DISTINCT abs(m3_den)), lambda a, b: lcm(a, b)) AS common FROM lines
    GROUP BY material
), sums AS (
    SELECT material, count(DISTINCT id_documento) AS docs_demanda_abierta,
           sum(part) * 10000 // common AS m3_demanda_abierta_material_total,
           sum(part) FILTER (centro_abastecedor = 'TCDS') * 10000 // common AS m3_demanda_tcds,
           sum(part) FILTER (centro_abastecedor = 'TCDC_TCD4') * 10000 // common AS m3_demanda_tcdc_tcd4
    FROM (SELECT *, m3_num * (common // m3_den) AS part FROM lines JOIN denominators USING (material))
    GROUP BY material, common
)
SELECT material, docs_demanda_abierta,
       round(coalesce(COLUMNS('^m3_.*'), 0)::DECIMAL(30, 0) * 0.0001, 3)::DECIMAL(25, 3) AS '\0'
FROM sums
