-- uses: dated_lines, line_fulfillment, line_billing_rollup, confirmed_goods_issue
WITH departures AS (
    SELECT vbelv AS id_documento, posnv AS posicion, max(fecha_salida) AS left_on,
           sum([item.lfimg FOR item IN lips IF item.posnr = posnn][1]) AS units
    FROM vbfa JOIN likp_vbrk USING (vbeln) JOIN confirmed_goods_issue ON entrega = vbeln
    WHERE vbtyp_n = 'J' AND fecha_salida IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT mes, if(cuenta_clave, bill_to, 'OTROS') AS cliente, categoria_cumplimiento AS categoria_informada,
           CASE WHEN facturado = 'S' AND left_on <= fecha_limite
                    THEN if(coalesce(units, 0) >= cantidad_venta, 'Cumplido', 'Cumple parcial')
                WHEN facturado = 'S' AND left_on <= fecha_vigencia THEN 'Cumplido con atraso'
                WHEN plazo_restante < 0 THEN 'Venta perdida'
                ELSE if(fecha_limite < DATE '2026-10-21', 'Atrasado en curso', 'Pendiente') END AS categoria_confirmada,
           count(*) AS lineas, count(*) FILTER (fecha_limite < DATE '2026-10-21') AS lineas_vencidas,
           coalesce(sum(valor_neto_clp), 0)::DECIMAL(25, 2) AS valor_clp
    FROM dated_lines
    JOIN line_fulfillment USING (id_documento, posicion)
    JOIN line_billing_rollup USING (id_documento, posicion)
    LEFT JOIN departures USING (id_documento, posicion)
    GROUP BY ALL
)
FROM pairs JOIN (
    SELECT mes, cliente,
           sum(if(categoria_informada = 'Cumplido', lineas_vencidas, 0)) / nullif(sum(lineas_vencidas), 0)
               AS fill_rate_informado,
           sum(if(categoria_confirmada = 'Cumplido', lineas_vencidas, 0)) / nullif(sum(lineas_vencidas), 0)
               AS fill_rate_confirmado
    FROM pairs GROUP BY ALL
) USING (mes, cliente)
