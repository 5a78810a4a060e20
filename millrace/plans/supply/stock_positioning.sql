-- uses: line_cover, line_measures
SELECT id_documento, posicion, local_stock AS stock_centro_abastecedor, local_demand AS m3_demanda_abierta_centro_zona,
       if(stock > 0, if(stock < m3_venta, 'Stock parcial', 'Stock disponible'), 'Sin stock')
           AS categoria_cobertura_stock,
       categoria_posicionamiento_stock
FROM line_cover JOIN line_measures USING (id_documento, posicion)
WHERE umbral_pct = 50
