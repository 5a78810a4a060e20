-- Each transport's cost per currency, beside the lines that it carried and their delivered weight.
WITH costs AS (
    SELECT tknum, waers, coalesce(sum(netwr * if(waers = 'CLP', 100, 1)), 0) AS cost
    FROM (
        SELECT DISTINCT ON (tknum, fknum, fkpos) *
        FROM (
            SELECT tknum, unnest(items, max_depth := 2), generate_subscripts(items, 1) AS place
            FROM (SELECT tknum, [item FOR item IN vfkp IF item IS NOT NULL] AS items FROM vttk)
        )
        ORDER BY place
    )
    GROUP BY ALL
), carried AS (
    SELECT tknum, vbelv, posnv, sum([item.lfimg FOR item IN lips IF item.posnr = posnn][1]) AS units
    FROM vbfa
    LEFT JOIN likp_vbrk USING (vbeln)
    JOIN (SELECT DISTINCT tknum, lpad(unnest(vttp), 10, '0') AS entrega FROM vttk) ON entrega = lpad(vbeln, 10, '0')
    WHERE vbtyp_n = 'J'
    GROUP BY ALL
), weighed AS (
    SELECT tknum, vbelv AS id_documento, posnv AS posicion, [u FOR u IN marm IF u.meinh = vrkme][1] AS unit,
           (unit).umrez IS NOT NULL AND (unit).umren <> 0 AS usable,
           (units * 1000)::HUGEINT * if(usable, (unit).umrez * 1000, 1)::HUGEINT * (brgew * 1000)::HUGEINT
               * MAP {'G': 1, 'KG': 1000, 'TO': 1000000, 'TON': 1000000}[gewei]
               // (100000 * if(usable, (unit).umren * 1000, 1)::HUGEINT) AS decigrams
    FROM carried JOIN vbap ON vbeln = vbelv AND posnr = posnv LEFT JOIN mara USING (matnr)
)
SELECT tknum, waers, id_documento, posicion,
       CASE WHEN posicion IS NOT NULL THEN round(greatest(decigrams, 0)::DECIMAL(30, 0) * 0.0001, 3)
       END::DECIMAL(25, 3) AS kg, cost
FROM costs LEFT JOIN weighed USING (tknum)
