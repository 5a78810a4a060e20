-- uses: domestic_sales_report
SELECT grouping(mes, zona_logistica, nivel_2_familia, categoria_cumplimiento) AS nivel,
       mes, zona_logistica, nivel_2_familia, categoria_cumplimiento,
       count(*) AS lineas, count(DISTINCT id_documento) AS pedidos,
       coalesce(sum(m3_venta), 0)::DECIMAL(25, 3) AS m3_venta,
       coalesce(sum(valor_neto_clp), 0)::DECIMAL(25, 2) AS valor_neto_clp
FROM (SELECT *, date_trunc('month', fecha_creacion)::DATE AS mes FROM domestic_sales_report)
GROUP BY CUBE (mes, zona_logistica, nivel_2_familia, categoria_cumplimiento)
HAVING lineas > 0
