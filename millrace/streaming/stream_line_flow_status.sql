SELECT vbelv AS id_documento, posnv AS posicion, matnr AS material,
       count(DISTINCT vbfa.vbeln) FILTER (vbtyp_n = 'J') AS entregas,
       count(DISTINCT vbfa.vbeln) FILTER (vbtyp_n = 'M') AS facturas,
       count(DISTINCT vbfa.vbeln) FILTER (vbtyp_n = 'O') AS abonos,
       last(vbfa.vbeln ORDER BY created_at, vbfa.vbeln) AS ultimo_documento,
       last(vbtyp_n ORDER BY created_at, vbfa.vbeln, vbtyp_n) AS ultimo_tipo, max(created_at) AS ultimo_cambio
FROM vbfa JOIN vbap ON vbap.vbeln = vbelv AND posnr = posnv
GROUP BY ALL
