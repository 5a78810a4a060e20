-- uses: white_space
WITH numbers AS (
    SELECT * EXCLUDE (cantidad, peso_neto, volumen_m3, us_fob),
           try_cast(regexp_extract(
               trim(COLUMNS('^(cantidad|peso_neto|volumen_m3|us_fob)$'), (FROM white_space)),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DOUBLE).nullif('inf').nullif('-inf') AS '\0'
    FROM customs
    WHERE regexp_full_match(calmonth, '\d{6}') AND calmonth >= '1900' AND calmonth[5:] BETWEEN '01' AND '12'
)
SELECT numero_de_aceptacion, calmonth, try_strptime(calmonth, '%Y%m')::DATE AS periodo, year(periodo) AS anio,
       if(suffix(rut, '.0'), left(rut, -2), rut) AS rut, numbers.rut AS rut_original,
       importador, marca, variedad, pais_destino, tipo_familia, tipo_subfamilia, partida_arancelaria, descripcion,
       cantidad, unidad_de_medida, peso_neto, volumen_m3, us_fob, via_de_transporte, aduana
FROM numbers
