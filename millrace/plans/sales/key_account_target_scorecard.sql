-- uses: fill_rate_monthly
WITH months AS (
    SELECT *, cumplidas >= target * lineas AS met
    FROM fill_rate_monthly
    JOIN (VALUES ('0007000001', 0.70), ('0007000002', 0.65), ('0007000003', 0.60), ('0007000004', 0.75))
        AS targets(cliente, target) USING (cliente)
)
SELECT mes, cliente, target::DOUBLE AS meta, lineas, cumplidas, fill_rate_lineas, fill_rate_lineas - meta AS brecha,
       list_min([more FOR more IN range(lineas + 1) IF cumplidas + more >= target * lineas]) AS lineas_faltantes,
       met AS cumple_meta, so_far AS fill_rate_acumulado, so_far - meta AS brecha_acumulada,
       list_position(list_append(latest_first, true), true)::BIGINT - 1 AS meses_bajo_meta
FROM months, LATERAL (
    SELECT sum(past.cumplidas) / sum(past.lineas) AS so_far, list(past.met ORDER BY past.mes DESC) AS latest_first
    FROM months past WHERE past.cliente = months.cliente AND past.mes <= months.mes
)
