-- uses: order_partners
WITH zones(zona, regions, centro_abastecedor) AS (VALUES
    ('Zona Metropolitana', ['13', 'SA'], 'TCDS'),
    ('Zona Centro Norte', ['05', '06', '18'], 'TCDS'),
    ('Zona Norte Chico', ['03', '04'], 'TCDC_TCD4'),
    ('Zona Norte Grande', ['01', '02', '15', '17'], 'TCDC_TCD4'),
    ('Zona Centro Sur', ['07', '08', '19', '20', '21'], 'TCDC_TCD4'),
    ('Zona Sur', ['09', '10', '14', '22', '23'], 'TCDC_TCD4'),
    ('Zona Austral', ['11', '12', '16', '24'], 'TCDC_TCD4')
), trucks(centro_abastecedor, clase_camion, max_vol, max_kg) AS (VALUES
    ('TCDS', '21', 17::BIGINT, 16000::BIGINT), ('TCDC_TCD4', '20', 44, 28000)
)
SELECT id_documento, region, coalesce(zona, 'Región No Configurada') AS zona_logistica,
       centro_abastecedor, clase_camion, max_vol, max_kg
FROM order_partners
LEFT JOIN (SELECT *, unnest(regions) AS region FROM zones) USING (region)
LEFT JOIN trucks USING (centro_abastecedor)
