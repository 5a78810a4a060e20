-- uses: document_flow_lineage
WITH lines AS (
    SELECT vbeln AS id_documento, posnr AS posicion FROM vbap
), events AS (
    SELECT id_documento, posicion, vbeln, vbtyp_n, row_number() OVER cycle AS step,
           sum((vbtyp_n = 'M')::INT - (vbtyp_n = 'J')::INT) OVER cycle AS overbilled,
           vbtyp_n NOT IN ('J', 'M') AS is_foreign
    FROM (SELECT id_documento, posicion, documento, item FROM document_flow_lineage UNION ALL SELECT *, * FROM lines)
    JOIN vbfa ON vbelv = documento AND posnv = item
    GROUP BY id_documento, posicion, vbeln, vbtyp_n
    WINDOW cycle AS (PARTITION BY id_documento, posicion ORDER BY min(created_at), vbeln, vbtyp_n)
)
SELECT id_documento, posicion, count(step) AS eventos,
       coalesce(string_agg(vbtyp_n, '>' ORDER BY step), '') AS secuencia,
       (count(*) FILTER (is_foreign) + greatest(max(overbilled), 0))::BIGINT AS desviaciones,
       arg_min(vbeln, step) FILTER (is_foreign OR overbilled > 0) AS primer_desvio,
       count(*) OVER (PARTITION BY secuencia) AS lineas_secuencia
FROM lines LEFT JOIN events USING (id_documento, posicion)
GROUP BY id_documento, posicion
