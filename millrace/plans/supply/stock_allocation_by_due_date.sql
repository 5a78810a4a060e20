-- uses: open_demand_lines, order_deadlines, warehouse_units
SELECT id_documento, posicion, material, demanda,
       (least(through, stock) - least(through - demanda, stock))::DECIMAL(25, 3) AS asignado,
       (demanda - asignado)::DECIMAL(25, 3) AS faltante
FROM (
    SELECT *, un_demanda_abierta_total AS demanda, greatest(in_warehouses, 0) AS stock,
           sum(un_demanda_abierta_total)
               OVER (PARTITION BY material ORDER BY fecha_entrega_preferente_efectiva, id_documento, posicion)
                   AS through
    FROM open_demand_lines JOIN order_deadlines USING (id_documento) LEFT JOIN warehouse_units USING (material)
    WHERE material IS NOT NULL AND un_demanda_abierta_total > 0
)
