-- uses: domestic_order_lines, material_catalog, modal_hierarchy, white_space
-- The domestic lines under the pack rule.
SELECT id_documento, posicion, material, cantidad_venta AS quantity, unidades_por_paquete AS pack
FROM domestic_order_lines
JOIN material_catalog USING (material)
JOIN modal_hierarchy ON matnr_norm = ltrim(trim(material, (FROM white_space)), '0')
WHERE upper(nivel_2) IN ('AGLOMERADO', 'MDF') AND upper(nivel_3) IN ('RECUBIERTO', 'DESNUDO')
  AND um_venta = 'ST' AND pack > 0 AND quantity > 0 AND canal_distribucion IN ('15', '19') IS NOT TRUE
