-- uses: place_buckets, material_attribute_levels, material_catalog, material_volume_factors
SELECT matnr, werks, lgort,
       CASE bucket WHEN 'libres_zonatraspaso' THEN 'TRASPASO' WHEN 'libres_operaciones' THEN 'OPERACIONES'
            ELSE 'LOGISTICA' END AS clase,
       familia, subfamilia, stock_pedido, labst AS stock, labst * m3_por_unidad AS m3
FROM mard
JOIN place_buckets USING (werks, lgort)
LEFT JOIN (material_catalog JOIN material_attribute_levels USING (material)
    JOIN material_volume_factors USING (material))
       ON material = matnr
WHERE labst > 0 AND werks <> 'TCP1'
