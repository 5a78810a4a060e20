-- uses: domestic_sales_report, export_orders_report, stock_family_report
SELECT informe, DATE '2026-10-21' AS fecha_corte, filas, claves, coalesce(amount, 0)::DECIMAL(25, 3) AS total
FROM (
    SELECT 'domestic_sales_report', count(*), count(DISTINCT id_documento), sum(m3_venta) FROM domestic_sales_report
    UNION ALL
    SELECT 'export_orders_report', count(*), count(DISTINCT documento_de_ventas), sum(cta_ped_m3_b)
    FROM export_orders_report
    UNION ALL
    SELECT 'stock_family_report', count(*), count(DISTINCT material), sum(un_disponible_logistica)
    FROM stock_family_report
) totals(informe, filas, claves, amount)
