-- uses: dated_lines, line_fulfillment, line_shipping_status
SELECT id_documento,
       coalesce(sum(cantidad_despachada), 0)::DECIMAL(25, 3) AS unidades_entregadas,
       sum(cantidad_venta)::DECIMAL(25, 3) AS unidades_comprometidas,
       CASE WHEN unidades_entregadas = 0 THEN if(min(plazo_restante) < 0, 'Venta perdida', 'Pendiente')
            WHEN unidades_entregadas < unidades_comprometidas THEN 'Cumple parcial'
            WHEN list(categoria_cumplimiento) && ['Cumplido con atraso', 'Atrasado en curso'] THEN 'Cumplido con atraso'
            ELSE 'Cumplido' END AS categoria_cumplimiento_cabecera,
       CASE count(fecha_envio)
            WHEN count(*) THEN 'Despachado total'
            WHEN 0 THEN arg_min(estado_envio,
               ['Cliente retira', 'Planificado', 'No planificado'].list_position(estado_envio))
            ELSE 'Despachado parcial' END AS estado_envio_cabecera
FROM dated_lines
JOIN line_fulfillment USING (id_documento, posicion)
JOIN line_shipping_status USING (id_documento, posicion)
GROUP BY id_documento
