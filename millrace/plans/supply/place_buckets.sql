-- The stock bucket of each plant and location that has one.
SELECT werks, lgort,
       CASE WHEN werks IN ('TCDS', 'TCDC', 'TCD4') AND lgort NOT IN ('V111', 'V112') THEN 'logistica_' || lower(werks)
            WHEN werks = 'TCP7' AND lgort IN ('V001', 'V004') THEN 'logistica_tcdc'
            WHEN werks IN ('TCP1', 'TCP5', 'TCP7')
                THEN MAP {'PPT': 'libres_zonatraspaso', 'PAP': 'libres_operaciones'}[lgort[:3]] END AS bucket
FROM (SELECT werks, lgort FROM mard UNION SELECT werks, lgort FROM mseg)
WHERE bucket IS NOT NULL
