-- uses: modal_hierarchy
WITH tests AS (
    SELECT mask, target, [level FOR level IN range(4) IF mask >> level & 1 = 1] AS given
    FROM range(1, 15) masks(mask), range(4) targets(target)
    WHERE mask >> target & 1 = 0
), cells AS (
    SELECT mask, target, given, [levels[level + 1] FOR level IN given] AS known, levels[target + 1], count(*) AS n
    FROM (SELECT [nivel_2, nivel_3, nivel_4, nivel_5] AS levels FROM modal_hierarchy), tests
    GROUP BY ALL
), tested AS (
    SELECT mask, target, given, sum(n)::BIGINT AS materiales, sum(n - most)::BIGINT AS excepciones,
           excepciones <= 0.05 * materiales AS se_cumple
    FROM (SELECT mask, target, given, known, sum(n) AS n, max(n) AS most FROM cells GROUP BY ALL)
    GROUP BY mask, target, given
)
SELECT array_to_string(['nivel_' || (level + 2) FOR level IN given], ', ') AS determinantes,
       'nivel_' || (target + 2) AS dependiente, materiales, excepciones, se_cumple,
       se_cumple AND NOT EXISTS (FROM tested part WHERE part.se_cumple AND part.target = whole.target
                                   AND part.mask < whole.mask AND part.mask & whole.mask = part.mask) AS es_minima
FROM tested whole
