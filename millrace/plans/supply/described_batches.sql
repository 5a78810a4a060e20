-- uses: batch_age, material_catalog, material_volume_factors
SELECT matnr, werks, lgort, charg, descripcion_material, cantidad, cantidad * m3_por_unidad AS m3,
       coalesce(metodo_conversion_m3, 'SIN_CONVERSION') AS metodo_conversion_m3, fecha_lote, antiguedad_dias
FROM batch_age LEFT JOIN (material_catalog JOIN material_volume_factors USING (material)) ON material = matnr
