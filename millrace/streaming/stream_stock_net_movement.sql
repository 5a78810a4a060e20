SELECT matnr, werks, lgort, count(*) AS movimientos,
       sum(if(shkzg = 'S', menge, 0))::DECIMAL(25, 3) AS entradas,
       sum(if(shkzg = 'H', menge, 0))::DECIMAL(25, 3) AS salidas,
       (entradas - salidas)::DECIMAL(25, 3) AS neto, max(budat) AS ultima_fecha
FROM (SELECT DISTINCT * FROM mseg)
WHERE matnr IS NOT NULL AND menge IS NOT NULL AND shkzg IN ('S', 'H')
GROUP BY matnr, werks, lgort
