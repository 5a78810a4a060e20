-- uses: material_catalog, modal_hierarchy, stock_buckets, warehouse_units, white_space
SELECT tipo_material, COLUMNS('^nivel_'), material, descripcion_material, meins AS um_base, stock_pedido,
       cant_min_pedido_tcdc, coalesce(COLUMNS('^un_logistica.*'), 0) AS '\0',
       coalesce(in_warehouses, 0)::DECIMAL(25, 3) AS un_disponible_logistica
FROM (SELECT matnr AS material, meins, ltrim(trim(matnr, (FROM white_space)), '0') AS matnr_norm FROM mara)
JOIN material_catalog USING (material)
LEFT JOIN modal_hierarchy USING (matnr_norm)
LEFT JOIN stock_buckets USING (material)
LEFT JOIN warehouse_units USING (material)
WHERE tipo_material = 'Z903'
  AND coalesce(MAP {'P': true, 'S': true, 'D': false}[trim(stock_pedido, (FROM white_space))], in_warehouses > 0)
ORDER BY COLUMNS('^nivel_') NULLS FIRST, material
