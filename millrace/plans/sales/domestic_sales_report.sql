-- uses: dated_lines, line_commercial_terms, line_billing_rollup, line_measures, line_closures, line_shipping_status
-- uses: line_fulfillment, line_repack, stock_positioning, backlog_aging, open_demand_lines
-- uses: order_partners, order_routing, order_code_texts, order_fulfillment, truck_occupancy, order_repack_share
-- uses: material_catalog, material_attribute_levels, modal_hierarchy, stock_buckets, open_demand_by_material
-- uses: pack_size_analysis, white_space
SELECT id_documento, oc_cliente, oc_cliente_posicion, incoterm_cabecera,
       fecha_creacion, fecha_garantia, fecha_entrega_preferente, fecha_entrega_preferente_efectiva, fecha_vigencia,
       plazo_restante, dias_atraso_preferente, primera_fecha,
       fecha_creacion_entrega, fecha_envio, cantidad_despachada, estado_envio, dias_creacion_a_despacho,
       envio_a_tiempo, categoria_cumplimiento,
       line_billing_rollup.* EXCLUDE (id_documento, posicion),
       grupo_vendedores, descripcion_grupo_vendedores, canal_distribucion, descripcion_canal, sector,
       descripcion_sector,
       bloqueo_entrega, descripcion_bloqueo_entrega, status_credito, descripcion_status_credito,
       posicion, motivo_rechazo, line_closures.* EXCLUDE (id_documento, posicion),
       order_partners.* EXCLUDE (id_documento, region),
       material, descripcion_material, tipo_material,
       nivel_2 AS nivel_2_familia, nivel_3 AS nivel_3_subfamilia, nivel_4 AS nivel_4_marca, nivel_6_nivelrg,
       stock_pedido, tipo_fillrate, cant_min_pedido_tcdc,
       region, zona_logistica, centro_abastecedor, centro_vbap, clase_camion, max_vol, max_kg,
       cantidad_venta, um_venta, unidades_por_paquete, m3_venta, kg_venta, kg_neto_venta, valor_neto_clp,
       coalesce(COLUMNS('^m3_(libres|logistica)_.*'), 0) AS '\0',
       coalesce(COLUMNS('^un_logistica_.*'), 0) AS '\0',
       coalesce(COLUMNS('^un_libres_.*|^m3_disponible_logistica|^docs_demanda_abierta'), 0) AS '\0',
       coalesce(COLUMNS('^.._demanda_abierta_total|^m3_demanda_seg.'), 0) AS '\0',
       stock_centro_abastecedor, m3_demanda_abierta_centro_zona,
       coalesce(m3_demanda_abierta_material_total, 0) AS m3_demanda_abierta_material_total,
       categoria_cumplimiento_cabecera, estado_envio_cabecera, m3_pedido, ocupacion_camion, kg_pedido,
       ocupacion_camion_kg,
       segmento_dias_vigencia, orden_segmento_dias_vigencia, categoria_cobertura_stock, categoria_posicionamiento_stock,
       aplica_repaqueteo, es_repaqueteo, flag_repaqueteo, tipo_cantidad_vs_paquete,
       packs.* EXCLUDE (material, aplica_repaqueteo),
       order_repack_share.* EXCLUDE (id_documento),
       paquetes_completos, piezas_repaqueteo
FROM dated_lines
JOIN line_commercial_terms USING (id_documento, posicion)
JOIN line_billing_rollup USING (id_documento, posicion)
JOIN line_measures USING (id_documento, posicion)
JOIN line_closures USING (id_documento, posicion)
JOIN line_shipping_status USING (id_documento, posicion)
JOIN line_fulfillment USING (id_documento, posicion)
JOIN line_repack USING (id_documento, posicion)
JOIN stock_positioning USING (id_documento, posicion)
JOIN order_partners USING (id_documento)
JOIN (SELECT * EXCLUDE (region) FROM order_routing) USING (id_documento)
JOIN order_code_texts USING (id_documento)
JOIN order_fulfillment USING (id_documento)
JOIN truck_occupancy USING (id_documento)
JOIN order_repack_share USING (id_documento)
LEFT JOIN backlog_aging USING (id_documento, posicion)
LEFT JOIN (SELECT * EXCLUDE (material, centro_abastecedor) FROM open_demand_lines) USING (id_documento, posicion)
LEFT JOIN material_catalog USING (material)
LEFT JOIN material_attribute_levels USING (material)
LEFT JOIN stock_buckets USING (material)
LEFT JOIN open_demand_by_material USING (material)
LEFT JOIN (SELECT *, 'S' AS aplica_repaqueteo FROM pack_size_analysis) packs USING (material, aplica_repaqueteo)
LEFT JOIN white_space ON true
LEFT JOIN modal_hierarchy ON matnr_norm = ltrim(trim(material, characters), '0')
