-- uses: domestic_order_lines, line_measures, order_routing
SELECT id_documento,
       coalesce(sum(m3_venta), 0)::DECIMAL(25, 3) AS m3_pedido,
       coalesce(sum(kg_venta), 0)::DECIMAL(25, 3) AS kg_pedido,
       round(((m3_pedido * 100000)::HUGEINT // max_vol)::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(25, 4)
           AS ocupacion_camion,
       round(((kg_pedido * 100000)::HUGEINT // max_kg)::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(25, 4)
           AS ocupacion_camion_kg
FROM domestic_order_lines JOIN line_measures USING (id_documento, posicion) JOIN order_routing USING (id_documento)
GROUP BY id_documento, max_vol, max_kg
