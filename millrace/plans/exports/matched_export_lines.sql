-- uses: export_lines_clean
SELECT *
FROM export_lines_clean
LEFT JOIN (
    SELECT DISTINCT ON (1, 2) lpad(vbeln, 10, '0'), lpad(posnr, 6, '0'), true, matnr, kwmeng, vrkme, abgru
    FROM vbap ORDER BY vbeln, posnr
) erp(vbeln, posnr, in_erp) USING (vbeln, posnr)
