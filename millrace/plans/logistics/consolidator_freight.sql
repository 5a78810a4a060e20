WITH items AS (
    SELECT DISTINCT ON (tknum, fknum, fkpos) *
    FROM (SELECT tknum, unnest(vfkp, max_depth := 2), generate_subscripts(vfkp, 1) AS place FROM vttk)
    WHERE fkpty = 'ZE18'
    ORDER BY place
)
SELECT tdlnr, waers, name1 AS proveedor, count(*) AS posiciones, count(DISTINCT tknum) AS transportes,
       coalesce(sum(netwr * if(waers = 'CLP', 100, 1)), 0)::DECIMAL(25, 2) AS importe
FROM items LEFT JOIN masters ON tabla = 'lfa1' AND codigo = tdlnr
GROUP BY ALL
