-- uses: described_batches, material_catalog, white_space
SELECT described_batches.*
FROM described_batches JOIN material_catalog ON material = matnr
WHERE tipo_material IN ('Z901', 'Z902', 'Z903') AND trim(stock_pedido, (FROM white_space)) = 'D'
