-- uses: dated_lines, order_routing
WITH line_days AS (
    SELECT zona_logistica, id_documento, valor_neto_clp, fecha_creacion, fecha_vigencia, fecha_envio,
           unnest(generate_series(DATE '2026-01-01', DATE '2026-10-21', INTERVAL 1 DAY))::DATE AS fecha
    FROM dated_lines JOIN order_routing USING (id_documento)
)
SELECT fecha, zona_logistica, count(*) FILTER (is_open) AS lineas,
       count(DISTINCT id_documento) FILTER (is_open) AS pedidos,
       coalesce(sum(valor_neto_clp) FILTER (is_open), 0)::DECIMAL(25, 2) AS valor_neto_clp
FROM (
    SELECT *, fecha BETWEEN fecha_creacion AND fecha_vigencia AND (fecha_envio > fecha) IS NOT FALSE AS is_open
    FROM line_days
)
GROUP BY fecha, zona_logistica
