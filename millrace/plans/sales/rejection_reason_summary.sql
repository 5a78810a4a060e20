-- uses: dated_lines, line_closures, white_space
SELECT mes, motivo_rechazo, descripcion_motivo_rechazo, pedido_cerrado,
       (status_credito = 'B') IS TRUE AS por_bloqueo_credito,
       count(*) AS lineas, count(*) - count(fecha_envio) AS lineas_sin_despacho,
       coalesce(sum(valor_neto_clp), 0)::DECIMAL(25, 2) AS valor_clp,
       coalesce(sum(valor_neto_clp) FILTER (fecha_envio IS NULL), 0)::DECIMAL(25, 2) AS valor_sin_despacho_clp
FROM dated_lines JOIN line_closures USING (id_documento, posicion)
WHERE trim(motivo_rechazo, (FROM white_space)) <> ''
GROUP BY ALL
