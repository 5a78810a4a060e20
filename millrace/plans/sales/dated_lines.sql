-- uses: domestic_order_lines, order_deadlines, header_entries, line_delivery_rollup
-- Domestic lines with their order's deadlines and their deliveries.
SELECT *, date_trunc('month', fecha_creacion)::DATE AS mes
FROM domestic_order_lines
JOIN order_deadlines USING (id_documento)
JOIN header_entries USING (id_documento)
JOIN line_delivery_rollup USING (id_documento, posicion)
