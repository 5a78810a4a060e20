-- uses: domestic_order_lines
WITH RECURSIVE baskets AS (
    SELECT DISTINCT id_documento, material FROM domestic_order_lines WHERE material IS NOT NULL
), frequent(members, holders) AS (
    SELECT [material], list(id_documento) FROM baskets GROUP BY material HAVING count(*) >= 5
    UNION ALL
    SELECT list_append(members, material), list(id_documento)
    FROM (SELECT members, unnest(holders) AS id_documento FROM frequent) JOIN baskets USING (id_documento)
    WHERE material > members[-1]
    GROUP BY members, material
    HAVING count(*) >= 5
), rules AS (
    SELECT [member FOR member IN members IF member <> consecuente] AS rest, consecuente, len(holders) AS pedidos,
           (SELECT count(DISTINCT id_documento) FROM baskets) AS all_baskets
    FROM (SELECT *, unnest(members) AS consecuente FROM frequent)
)
SELECT array_to_string(rest, ', ') AS antecedente, consecuente, len(rest) + 1 AS materiales, pedidos,
       pedidos / all_baskets AS soporte, pedidos / len(given.holders) AS confianza,
       confianza / (len(alone.holders) / all_baskets) AS elevacion
FROM rules JOIN frequent given ON given.members = rest JOIN frequent alone ON alone.members = [consecuente]
