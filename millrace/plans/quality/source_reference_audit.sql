WITH referring(regla, value) AS (
    SELECT 'vbap_vbak', vbeln FROM vbap
    UNION ALL SELECT 'vbap_mara', matnr FROM vbap
    UNION ALL SELECT 'vbfa_documento', vbeln FROM vbfa
    UNION ALL SELECT 'vbpa_kna1', unnest(vbpa).kunnr FROM vbak
    UNION ALL SELECT 'vfkp_lfa1', unnest(vfkp).tdlnr FROM vttk
    UNION ALL SELECT 'vttp_entrega', lpad(unnest(vttp), 10, '0') FROM vttk
    UNION ALL SELECT 'export_vbap', lpad(documento_de_ventas, 10, '0') || lpad(posicion_ped_venta, 6, '0')
    FROM export_lines
), known(regla, value) AS (
    SELECT 'vbap_vbak', vbeln FROM vbak
    UNION SELECT 'vbap_mara', matnr FROM mara
    UNION SELECT 'vbfa_documento', vbeln FROM likp_vbrk
    UNION SELECT 'vbpa_kna1', codigo FROM masters WHERE tabla = 'kna1'
    UNION SELECT 'vfkp_lfa1', codigo FROM masters WHERE tabla = 'lfa1'
    UNION SELECT 'vttp_entrega', lpad(vbeln, 10, '0') FROM likp_vbrk
    UNION SELECT 'export_vbap', lpad(vbeln, 10, '0') || lpad(posnr, 6, '0') FROM vbap
)
SELECT regla, count(referring.regla) AS filas, filas - count(referring.value) AS nulas,
       count(referring.value) - count(known.value) AS huerfanas
FROM unnest(['vbap_vbak', 'vbap_mara', 'vbfa_documento', 'vbpa_kna1', 'vfkp_lfa1', 'vttp_entrega', 'export_vbap'])
    rules(regla)
LEFT JOIN referring USING (regla)
LEFT JOIN known USING (regla, value)
GROUP BY regla
