-- uses: white_space, customs_exporter_groups
WITH cleaned AS (
    SELECT customs.*, grupo,
           upper(trim(marca, (FROM white_space))) AS brand, upper(trim(variedad, (FROM white_space))) AS variety
    FROM customs LEFT JOIN customs_exporter_groups known
      ON known.rut = trim(if(suffix(customs.rut, '.0'), left(customs.rut, -2), customs.rut), (FROM white_space))
), owners AS (
    SELECT clue, value, grupo, count(*) AS own, sum(count(*)) OVER (PARTITION BY clue, value) AS everyone
    FROM (SELECT grupo, unnest(['MARCA', 'VARIEDAD']) AS clue, unnest([brand, variety]) AS value FROM cleaned)
    WHERE grupo IS NOT NULL AND value <> ''
    GROUP BY clue, value, grupo
    QUALIFY everyone >= 3 AND 5 * own >= 4 * everyone
)
SELECT numero_de_aceptacion, calmonth, marca, variedad,
       try_cast(regexp_extract(trim(us_fob, (FROM white_space)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           .nullif('inf').nullif('-inf') AS us_fob,
       coalesce(b.grupo, v.grupo) AS grupo, coalesce(b.clue, v.clue, 'SIN_ATRIBUIR') AS criterio,
       coalesce(b.own / b.everyone, v.own / v.everyone) AS confianza
FROM cleaned
LEFT JOIN owners b ON b.clue = 'MARCA' AND b.value = brand
LEFT JOIN owners v ON v.clue = 'VARIEDAD' AND v.value = variety
WHERE cleaned.grupo IS NULL
