SELECT DISTINCT matnr
FROM vbap JOIN vbak USING (vbeln)
WHERE auart = 'ZPN' AND matnr IS NOT NULL
