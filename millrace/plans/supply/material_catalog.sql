-- uses: white_space
SELECT matnr AS material, mtart AS tipo_material,
       [t.maktx FOR t IN makt IF t.spras = 'S'][1] AS descripcion_material,
       [p.preno FOR p IN marc IF p.werks = 'TCDS'][1] AS stock_pedido,
       [p.maabc FOR p IN marc IF p.werks = 'TCDS'][1] AS tipo_fillrate,
       list_max([s.aumng FOR s IN mvke IF s.vkorg = 'CL11' AND s.vtweg = '84']) AS cant_min_pedido_tcdc,
       list_max([u.umrez FOR u IN marm IF u.meinh = 'PAK']) AS unidades_por_paquete,
       if(stock_pedido IS NULL, 20, MAP {'P': 20, 'S': 0, 'D': 0}[trim(stock_pedido, (FROM white_space))])::BIGINT
           AS horizonte_dias
FROM mara
