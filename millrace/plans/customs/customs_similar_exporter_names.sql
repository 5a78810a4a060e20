-- uses: white_space
WITH spellings AS (
    SELECT name, count(*) AS filas, ' ' || trim(regexp_replace(name, '[^\pL\pN]+', ' ', 'g')) || ' ' AS spaced
    FROM (SELECT upper(trim(importador, (FROM white_space))) AS name FROM customs)
    GROUP BY name
), sets AS (
    SELECT name, filas, list_distinct([spaced[start:start + 2] FOR start IN range(1, length(spaced) - 1)]) AS grams
    FROM spellings
    WHERE name NOT IN ('OTROS', '')
), rivals AS (
    SELECT DISTINCT ON (own.name) own.name, other.name AS nombre_habitual,
           len(list_intersect(own.grams, other.grams)) / len(list_distinct(own.grams || other.grams)) AS similitud
    FROM sets own JOIN sets other ON (-other.filas, other.name) < (-own.filas, own.name)
    WHERE len(own.grams) > 0 AND similitud >= 0.6
    ORDER BY similitud DESC, other.filas DESC, other.name
)
SELECT name AS nombre, filas, nombre_habitual, similitud
FROM sets LEFT JOIN rivals USING (name)
