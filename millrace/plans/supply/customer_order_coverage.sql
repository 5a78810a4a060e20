-- uses: open_demand_lines, order_partners, order_routing, order_deadlines, forward_coverage_monitor
SELECT id_documento, posicion, codigo_responsable_factura, nombre_responsable_factura,
       codigo_destinatario_mercaderia, nombre_destinatario_mercaderia, zona_logistica,
       material, fecha_entrega_preferente_efectiva, segmento_dias, un_demanda_abierta_total AS demanda,
       CASE WHEN material IS NOT NULL
            THEN sum(un_demanda_abierta_total) OVER (PARTITION BY material ORDER BY fecha_entrega_preferente_efectiva)
       END::DECIMAL(25, 3) AS demanda_acumulada,
       disponible_estricto, disponible_amplio, horizonte_dias,
       CASE WHEN material IS NULL THEN 'SIN_DATOS'
            WHEN demanda_acumulada <= disponible_estricto THEN 'CUBIERTO'
            WHEN demanda_acumulada <= disponible_amplio THEN 'CUBIERTO_EN_PLANTA'
            WHEN horizonte_dias > 0 AND -dias_atraso_preferente >= horizonte_dias THEN 'POR_PRODUCIR'
            ELSE 'QUIEBRE' END AS cobertura
FROM open_demand_lines
JOIN order_partners USING (id_documento)
JOIN order_routing USING (id_documento)
JOIN order_deadlines USING (id_documento)
LEFT JOIN forward_coverage_monitor USING (material)
WHERE NOT EXISTS (FROM vbfa WHERE vbtyp_n = 'J' AND vbelv = id_documento AND posnv = posicion)
