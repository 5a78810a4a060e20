-- uses: line_transports
WITH RECURSIVE rides AS (
    SELECT DISTINCT vbeln, tknum FROM line_transports
), reach(id_documento, vbeln) AS (
    SELECT vbeln, vbeln FROM rides
    UNION
    SELECT id_documento, fellow.vbeln FROM reach JOIN rides USING (vbeln) JOIN rides fellow USING (tknum)
)
SELECT id_documento, min(vbeln) AS grupo, count(DISTINCT vbeln) AS pedidos, count(DISTINCT tknum) AS transportes
FROM reach JOIN rides USING (vbeln)
GROUP BY id_documento
