-- uses: missed_lines, line_measures, daily_stock_backfill, place_buckets
WITH pools AS (
    SELECT matnr AS material, fecha AS fecha_control,
           sum(stock) FILTER (bucket ^@ 'logistica') AS ready, sum(stock) FILTER (bucket ^@ 'libres') AS at_factory
    FROM daily_stock_backfill history
    JOIN place_buckets place ON place.werks = history.werks AND place.lgort = history.lgort
    GROUP BY ALL
)
SELECT id_documento, posicion, fecha_control,
       coalesce(ready, 0)::DECIMAL(25, 3) AS stock_logistica,
       coalesce(at_factory, 0)::DECIMAL(25, 3) AS stock_produccion,
       CASE WHEN material IS NULL OR cantidad_base IS NULL THEN 'SIN_DATOS'
            WHEN stock_logistica >= cantidad_base THEN 'CON_STOCK'
            WHEN stock_logistica + stock_produccion >= cantidad_base THEN 'ESTADO_NO_DISPONIBLE'
            ELSE 'SIN_STOCK' END AS causa
FROM missed_lines JOIN line_measures USING (id_documento, posicion) LEFT JOIN pools USING (material, fecha_control)
