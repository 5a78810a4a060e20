-- uses: exact_line_measures
-- Cutting a quotient off after four places and rounding that to three is the same as rounding it once.
SELECT id_documento, posicion,
       round(COLUMNS(* EXCLUDE (id_documento, posicion))::DECIMAL(30, 0) * 0.0001, 3)::DECIMAL(25, 3)
FROM (
    SELECT id_documento, posicion,
           base_num * 10000 // base_den AS cantidad_base,
           m3_num * 10000 // m3_den AS m3_venta,
           base_num * (brgew * 1000)::HUGEINT * grams // (base_den * 100) AS kg_venta,
           base_num * (ntgew * 1000)::HUGEINT * grams // (base_den * 100) AS kg_neto_venta
    FROM exact_line_measures
)
