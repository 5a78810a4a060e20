-- uses: dated_lines, line_fulfillment, line_repack
SELECT tipo_cantidad_vs_paquete, cuenta_clave,
       count(*) AS lineas, count(*) FILTER (categoria_cumplimiento = 'Cumplido') AS cumplidas,
       cumplidas / lineas AS fill_rate, avg(fecha_envio - fecha_creacion) AS dias_envio_medio
FROM dated_lines JOIN line_fulfillment USING (id_documento, posicion) JOIN line_repack USING (id_documento, posicion)
WHERE aplica_repaqueteo = 'S' AND fecha_limite < DATE '2026-10-21'
GROUP BY tipo_cantidad_vs_paquete, cuenta_clave
