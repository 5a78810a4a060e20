WITH movements AS (
    SELECT DISTINCT matnr, werks, lgort, mblnr, zeile, budat, entered_at, if(shkzg = 'S', menge, -menge) AS change
    FROM mseg
    WHERE matnr IS NOT NULL AND menge > 0 AND shkzg IN ('S', 'H') AND budat <= DATE '2026-10-21'
), lots AS (
    FROM movements
    UNION ALL BY NAME
    SELECT matnr, werks, lgort, sum(labst) AS change
    FROM (SELECT matnr, werks, lgort, labst FROM mard UNION ALL SELECT matnr, werks, lgort, -change FROM movements)
    GROUP BY ALL
), laid AS (
    SELECT *, sum(abs(change)) OVER (PARTITION BY matnr, werks, lgort, change > 0
                                     ORDER BY budat NULLS FIRST, entered_at, mblnr, zeile) AS high,
           high - abs(change) AS low,
           least(sum(greatest(change, 0)) OVER place, sum(greatest(-change, 0)) OVER place) AS matched
    FROM lots
    WHERE change <> 0
    WINDOW place AS (PARTITION BY matnr, werks, lgort)
), shares(matnr, werks, lgort, estado, mblnr_entrada, zeile_entrada, fecha_entrada,
          mblnr_salida, zeile_salida, fecha_salida, cantidad) AS (
    SELECT r.matnr, r.werks, r.lgort, 'CONSUMIDO', r.mblnr, r.zeile, r.budat, i.mblnr, i.zeile, i.budat,
           least(r.high, i.high) - greatest(r.low, i.low)
    FROM laid r JOIN laid i ON r.matnr = i.matnr AND r.werks = i.werks AND r.lgort IS NOT DISTINCT FROM i.lgort
    WHERE r.change > 0 AND i.change < 0 AND r.low < i.high AND i.low < r.high
    UNION ALL
    SELECT matnr, werks, lgort, 'EN_STOCK', mblnr, zeile, budat, NULL, NULL, NULL, high - greatest(low, matched)
    FROM laid WHERE change > 0 AND high > matched
    UNION ALL
    SELECT matnr, werks, lgort, 'SIN_ENTRADA', NULL, NULL, NULL, mblnr, zeile, budat, high - greatest(low, matched)
    FROM laid WHERE change < 0 AND high > matched
)
SELECT * REPLACE (cantidad::DECIMAL(25, 3) AS cantidad),
       if(estado = 'EN_STOCK', DATE '2026-10-21', fecha_salida) - fecha_entrada AS dias
FROM shares
