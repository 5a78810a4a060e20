-- uses: ship_to_invoice_days
WITH waits AS (
    SELECT date_trunc('month', fecha_salida)::DATE AS mes,
           coalesce(fecha_factura <= DATE '2026-10-21', false) AS billed,
           if(billed, greatest(dias, 0), DATE '2026-10-21' - fecha_salida) AS wait
    FROM ship_to_invoice_days
    WHERE fecha_salida <= DATE '2026-10-21'
), steps AS (
    SELECT mes, dias, count(*) AS en_espera, count(*) FILTER (wait = dias AND billed) AS facturadas,
           count(*) FILTER (wait = dias AND NOT billed) AS pendientes
    FROM (SELECT DISTINCT mes, wait AS dias FROM waits) JOIN waits USING (mes)
    WHERE wait >= dias
    GROUP BY mes, dias
)
SELECT *, product(1 - facturadas / en_espera) OVER (PARTITION BY mes ORDER BY dias) AS prob_sin_factura
FROM steps
