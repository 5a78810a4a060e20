-- uses: dated_lines, order_routing, line_measures
SELECT id_documento, posicion, material, centro_abastecedor,
       1 + len([days FOR days IN [7, 15, 30, 45, 60] IF -dias_atraso_preferente > days]) AS segmento_dias,
       coalesce(m3_venta, 0) AS m3_demanda_abierta_total, coalesce(cantidad_base, 0) AS un_demanda_abierta_total,
       if(segmento_dias = 1, m3_demanda_abierta_total, 0) AS m3_demanda_seg1,
       if(segmento_dias = 2, m3_demanda_abierta_total, 0) AS m3_demanda_seg2,
       if(segmento_dias = 3, m3_demanda_abierta_total, 0) AS m3_demanda_seg3,
       if(segmento_dias = 4, m3_demanda_abierta_total, 0) AS m3_demanda_seg4,
       if(segmento_dias = 5, m3_demanda_abierta_total, 0) AS m3_demanda_seg5,
       if(segmento_dias = 6, m3_demanda_abierta_total, 0) AS m3_demanda_seg6
FROM dated_lines JOIN order_routing USING (id_documento) JOIN line_measures USING (id_documento, posicion)
WHERE plazo_restante >= 0 AND fecha_envio IS NULL
