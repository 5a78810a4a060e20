WITH RECURSIVE reach(id_documento, posicion, documento, item, saltos)
    USING KEY (id_documento, posicion, documento, item) AS (
    SELECT vbeln, posnr, vbeln, posnr, 0::BIGINT FROM vbap
    UNION ALL
    SELECT DISTINCT last.id_documento, last.posicion, vbeln, posnn, last.saltos + 1
    FROM reach last
    JOIN vbfa ON vbelv = last.documento AND posnv = last.item
    ANTI JOIN recurring.reach seen
        ON seen.id_documento = last.id_documento AND seen.posicion = last.posicion
       AND seen.documento = vbeln AND seen.item = posnn
)
SELECT *, NOT EXISTS (FROM vbfa WHERE vbelv = documento AND posnv = item) AS es_final
FROM reach
WHERE saltos > 0
