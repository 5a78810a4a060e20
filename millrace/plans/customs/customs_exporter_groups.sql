-- uses: white_space
WITH RECURSIVE pairs AS (
    SELECT DISTINCT trim(if(suffix(rut, '.0'), left(rut, -2), rut), (FROM white_space)) AS id,
           upper(trim(importador, (FROM white_space))).nullif('').nullif('OTROS') AS name
    FROM customs
), reach(rut, id) AS (
    SELECT id, id FROM pairs WHERE id <> ''
    UNION
    SELECT rut, next.id FROM reach JOIN pairs USING (id) JOIN pairs next USING (name) WHERE next.id <> ''
)
SELECT rut, min(id) AS grupo, count(DISTINCT id) AS ruts, count(DISTINCT name) AS nombres
FROM reach JOIN pairs USING (id)
GROUP BY rut
