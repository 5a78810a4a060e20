-- uses: sized_declarations
WITH sales AS (
    SELECT anio, tipo_familia, tax_id, sum(us_fob::VARCHAR::DECIMAL(25, 2))::DECIMAL(25, 2) AS fob_usd
    FROM sized_declarations WHERE tipo_familia IS NOT NULL AND us_fob > 0 GROUP BY ALL
)
SELECT anio, tipo_familia, row_number() OVER (PARTITION BY anio, tipo_familia ORDER BY fob_usd DESC, tax_id) AS puesto,
       tax_id AS rut, fob_usd, fob_usd::DOUBLE / nullif(market, 0)::DOUBLE AS participacion
FROM (SELECT *, sum(fob_usd) OVER (PARTITION BY anio, tipo_familia) AS market FROM sales)
WHERE tax_id IS NOT NULL
QUALIFY puesto <= 10
