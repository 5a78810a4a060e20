SELECT DISTINCT werks, lgort FROM mard
WHERE werks IN ('TCDS', 'TCDC', 'TCD2', 'TCD4', 'TCP1', 'TCP5', 'TCP7') AND lgort IN ('V111', 'V112')
   OR werks = 'TCP1' AND lgort IN ('A035', 'PAS2', 'PM31')
   OR werks = 'TCP5' AND lgort = 'A035'
   OR werks = 'TCP7' AND lgort IN ('A035', 'PLV1')
