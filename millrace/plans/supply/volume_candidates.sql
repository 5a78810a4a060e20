-- Every figure that a material has for its m³ per base unit, as a fraction, with the place of its source.
WITH sizes(unit, per_m3, place) AS (VALUES
    ('M3', 1, 1), ('DM3', 1000, 2), ('CDM', 1000, 2), ('L', 1000, 2), ('CM3', 1000000, 3)
), figures AS (
    SELECT matnr, place, (umren * 1000)::HUGEINT AS num, (umrez * 1000)::HUGEINT * per_m3 AS den
    FROM (SELECT matnr, unnest(marm, max_depth := 2) FROM mara) JOIN sizes ON unit = meinh
    WHERE umren IS NOT NULL AND umrez <> 0
    UNION ALL
    SELECT matnr, 4, (volum * 1000)::HUGEINT, 1000 * per_m3 FROM mara JOIN sizes ON unit = voleh WHERE volum <> 0
)
SELECT *, num / den AS m3, ['MARM_M3', 'MARM_DM3', 'MARM_CM3', 'MARA_VOLUM'][place] AS method,
       row_number() OVER (PARTITION BY matnr ORDER BY place, num / den DESC) = 1 AS chosen
FROM figures
