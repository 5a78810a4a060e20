SELECT vbeln, vbtyp, coalesce(quoted, list_min(own)) AS folio, coalesce(list_unique(own), 0)::BIGINT AS folios,
       CASE WHEN folios = 0 THEN 'SIN_FOLIO' WHEN vbtyp = 'J' THEN 'CON_FOLIO'
            ELSE if(quoted IS NULL, 'DIFIERE', 'COINCIDE') END AS resultado
FROM (
    SELECT *, [f.nfolio FOR f IN zconfol IF f.tipdoc = if(vbtyp = 'J', 'GDE', 'FAE')] AS own,
           [f.nfolio FOR f IN zconfol IF vbtyp = 'M' AND f.tipdoc = 'FAE' AND xblnr = 'FE:' || f.nfolio][1] AS quoted
    FROM likp_vbrk WHERE vbtyp IN ('J', 'M')
)
