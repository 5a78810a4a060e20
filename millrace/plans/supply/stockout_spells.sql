-- uses: daily_stock_backfill, place_buckets, domestic_order_lines
WITH empty_days AS (
    SELECT matnr, fecha
    FROM daily_stock_backfill LEFT JOIN place_buckets USING (werks, lgort)
    GROUP BY ALL
    HAVING coalesce(sum(stock) FILTER (bucket ^@ 'logistica'), 0) <= 0
), spells AS (
    SELECT matnr, min(fecha) AS desde, max(fecha) AS hasta, count(*) AS dias
    FROM (SELECT *, fecha - row_number() OVER (PARTITION BY matnr ORDER BY fecha)::INTEGER AS spell FROM empty_days)
    GROUP BY matnr, spell
)
SELECT *, (
    SELECT count(*) FROM domestic_order_lines WHERE material = matnr AND fecha_creacion BETWEEN desde AND hasta
) AS lineas_pedidas
FROM spells
