-- uses: domestic_order_lines, order_routing, stock_buckets, open_demand_by_material
-- The stock and demand behind each line, and its positioning at each threshold.
SELECT id_documento, posicion, umbral_pct,
       coalesce(m3_disponible_logistica, 0) AS stock, coalesce(m3_demanda_abierta_material_total, 0) AS demand,
       if(centro_abastecedor IS NULL, NULL, coalesce(
           if(centro_abastecedor = 'TCDS', m3_logistica_tcds, m3_disponible_logistica - m3_logistica_tcds), 0
       ))::DECIMAL(25, 3) AS local_stock,
       coalesce(CASE centro_abastecedor WHEN 'TCDS' THEN m3_demanda_tcds WHEN 'TCDC_TCD4'
           THEN m3_demanda_tcdc_tcd4 END, 0)
           AS local_demand,
       CASE WHEN local_demand = 0 THEN 'Posicionado'
            WHEN sign(local_demand) * (100 * local_stock - umbral_pct * local_demand) >= 0 THEN 'Posicionado'
            WHEN demand > 0 AND 100 * stock >= umbral_pct * demand THEN 'Pendiente posicionar'
            ELSE 'Sin stock total' END AS categoria_posicionamiento_stock
FROM (SELECT *, unnest(generate_series(10, 100, 10)) AS umbral_pct FROM domestic_order_lines)
JOIN order_routing USING (id_documento)
LEFT JOIN stock_buckets USING (material)
LEFT JOIN open_demand_by_material USING (material)
