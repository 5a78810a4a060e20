-- uses: dated_lines, line_fulfillment
SELECT mes, if(cuenta_clave, bill_to, 'OTROS') AS cliente,
       count(*) AS lineas, count(*) FILTER (categoria_cumplimiento = 'Cumplido') AS cumplidas,
       cumplidas / lineas AS fill_rate_lineas,
       coalesce(sum(valor_neto_clp), 0)::DECIMAL(25, 2) AS valor_clp,
       coalesce(sum(valor_neto_clp) FILTER (categoria_cumplimiento = 'Cumplido'), 0)::DECIMAL(25, 2)
           AS valor_cumplido_clp,
       valor_cumplido_clp::DOUBLE / nullif(valor_clp, 0)::DOUBLE AS fill_rate_valor
FROM dated_lines JOIN line_fulfillment USING (id_documento, posicion)
WHERE fecha_limite < DATE '2026-10-21'
GROUP BY mes, cliente
