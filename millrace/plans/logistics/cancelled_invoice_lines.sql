WITH RECURSIVE reach(id_documento, posicion, documento, item) AS (
    SELECT vbeln, posnr, vbeln, posnr FROM vbap
    UNION
    SELECT id_documento, posicion, vbeln, posnn
    FROM reach JOIN vbfa ON vbelv = documento AND posnv = item AND vbtyp_n IN ('M', 'N')
), invoices AS (
    SELECT *, EXISTS (FROM vbfa WHERE vbelv = documento AND posnv = item AND vbtyp_n = 'N') AS cancelled
    FROM reach
    WHERE (documento, item) <> (id_documento, posicion)
      AND EXISTS (FROM vbfa WHERE vbeln = documento AND posnn = item AND vbtyp_n = 'M')
      AND documento NOT IN (SELECT vbeln FROM likp_vbrk WHERE fkart IN ('ZNC', 'ZDEV', 'ZDV1'))
)
SELECT id_documento, posicion,
       count(DISTINCT documento) FILTER (cancelled) AS facturas_anuladas,
       count(DISTINCT documento) FILTER (NOT cancelled) AS facturas_vigentes
FROM invoices
GROUP BY id_documento, posicion
HAVING bool_or(cancelled)
