-- uses: domestic_order_lines, line_fulfillment
SELECT id_documento, posicion, material, fecha_creacion,
       greatest(fecha_creacion, least(fecha_limite, DATE '2026-10-21')) AS fecha_control
FROM domestic_order_lines JOIN line_fulfillment USING (id_documento, posicion)
WHERE categoria_cumplimiento NOT IN ('Cumplido', 'Pendiente')
