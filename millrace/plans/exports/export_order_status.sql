-- uses: export_lines_clean, export_line_stage
SELECT vbeln, len(stages) AS n_posiciones, len(valid) AS n_validas,
       CASE WHEN list_distinct(stages) = ['Rechazado'] THEN 'Rechazado'
            WHEN valid = [] THEN 'Sin estado'
            WHEN 'Bloqueo crédito' IN valid THEN 'Bloqueo crédito'
            WHEN list_unique(valid) = 1 THEN valid[1]
            WHEN 'Enviado' IN valid THEN 'Parcialmente enviado'
            WHEN 'Envio programado' IN valid THEN 'Parcialmente programado'
            WHEN 'Producido' IN valid THEN 'Parcialmente producido'
            ELSE 'En producción' END AS estado_pedido
FROM (
    SELECT *, [stage FOR stage IN stages IF stage NOT IN ('Rechazado', 'Sin estado')] AS valid
    FROM (SELECT vbeln, list(estado_posicion) AS stages FROM export_lines_clean NATURAL JOIN export_line_stage
        GROUP BY vbeln)
)
