-- uses: white_space
-- Every transport that carries a delivery of each order line.
SELECT lpad(vbelv, 10, '0') AS vbeln, lpad(posnv, 6, '0') AS posnr, tknum, erdat,
       nullif(upper(trim(signi, (FROM white_space))), '') AS carried,
       trim(shtyp, (FROM white_space)) = 'ZCL1' AND trim(vsart, (FROM white_space)) = '32' AS by_sea
FROM vbfa JOIN (SELECT *, lpad(unnest(vttp), 10, '0') AS entrega FROM vttk) ON entrega = lpad(vbfa.vbeln, 10, '0')
WHERE vbtyp_n = 'J'
