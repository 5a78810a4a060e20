WITH definitions AS (
    SELECT name1 AS attribute, list(codigo) AS numbers, flatten(list(textos ORDER BY codigo)) AS texts
    FROM masters WHERE tabla = 'cabn' GROUP BY name1
), codes AS (
    SELECT matnr, attribute, texts,
           list_max([a.atwrt FOR a IN ausp IF a.klart = '001' AND list_contains(numbers, a.atinn)]) AS code
    FROM mara LEFT JOIN definitions ON attribute ^@ 'RG_'
), shown AS (
    SELECT *, coalesce([t.texto FOR t IN texts IF t.atwrt = code AND t.spras = 'S'][1], code) AS text FROM codes
)
SELECT matnr AS material,
       any_value(text) FILTER (attribute = 'RG_FAMILIA') AS familia,
       any_value(text) FILTER (attribute = 'RG_SUBFAMILIA') AS subfamilia,
       any_value(text) FILTER (attribute = 'RG_MARCA') AS marca,
       any_value(text) FILTER (attribute = 'RG_NIVELRG') AS nivel_6_nivelrg
FROM shown
GROUP BY matnr
