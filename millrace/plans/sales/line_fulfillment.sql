-- uses: dated_lines, line_billing_rollup
SELECT id_documento, posicion,
       if(cuenta_clave, fecha_vigencia, fecha_entrega_preferente_efectiva) AS fecha_limite,
       CASE WHEN facturado = 'S' AND fecha_envio <= fecha_limite
                THEN if(coalesce(cantidad_despachada, 0) >= cantidad_venta, 'Cumplido', 'Cumple parcial')
            WHEN facturado = 'S' AND fecha_envio <= fecha_vigencia THEN 'Cumplido con atraso'
            WHEN plazo_restante < 0 THEN 'Venta perdida'
            ELSE if(fecha_limite < DATE '2026-10-21', 'Atrasado en curso', 'Pendiente') END AS categoria_cumplimiento
FROM dated_lines JOIN line_billing_rollup USING (id_documento, posicion)
