-- uses: sized_declarations
SELECT periodo, tax_id AS rut, count(*) AS filas, coalesce(fsum(volumen_m3), 0) AS m3,
       coalesce(fsum(peso_neto), 0) / 1000 AS peso_t, coalesce(fsum(us_fob), 0) AS fob_usd
FROM sized_declarations
GROUP BY periodo, tax_id
