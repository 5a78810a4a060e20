SELECT vbeln AS entrega, wbstk,
       CASE WHEN wbstk = 'C' THEN nullif(wadat_ist, DATE '0001-01-01') END AS fecha_salida,
       (wadat_ist <> DATE '0001-01-01') IS TRUE AND wbstk IS DISTINCT FROM 'C' AS solo_planificada
FROM likp_vbrk
WHERE vbtyp = 'J'
