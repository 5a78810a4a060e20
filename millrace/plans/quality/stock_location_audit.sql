-- uses: place_buckets, damage_places
WITH places AS (
    SELECT *, coalesce(labst, 0) AS stock, [b.charg FOR b IN mchb] AS names,
           list_sum([mchb[list_position(names, name)].clabs FOR name IN list_distinct(names) IF name <> '']) AS batched
    FROM mard
)
SELECT werks, lgort, coalesce(bucket, if(damaged, 'dano', 'sin_asignar')) AS uso,
       count(*) FILTER (stock <> 0) AS materiales, sum(stock)::DECIMAL(25, 3) AS unidades,
       count(*) FILTER (stock < 0) AS materiales_negativos,
       count(*) FILTER (stock <> coalesce(batched, 0)) AS materiales_descuadrados
FROM places
LEFT JOIN place_buckets USING (werks, lgort)
LEFT JOIN (SELECT *, true AS damaged FROM damage_places) USING (werks, lgort)
GROUP BY ALL
