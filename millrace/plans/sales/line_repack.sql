-- uses: domestic_order_lines, board_lines
SELECT id_documento, posicion,
       if(pack IS NULL, 'N', 'S') AS aplica_repaqueteo,
       CASE quantity % pack > 0 WHEN true THEN 'S' WHEN false THEN 'N' END AS es_repaqueteo,
       if(es_repaqueteo = 'S', 1, 0)::BIGINT AS flag_repaqueteo,
       CASE es_repaqueteo WHEN 'N' THEN 'Múltiplo exacto'
            WHEN 'S' THEN if(quantity < pack, 'Menor a 1 paquete', 'Paquetes + sueltas') END
                AS tipo_cantidad_vs_paquete,
       CASE es_repaqueteo WHEN 'S' THEN (quantity * 1000)::BIGINT // (pack * 1000)::BIGINT END AS paquetes_completos,
       nullif(quantity % pack, 0)::DECIMAL(15, 3) AS piezas_repaqueteo
FROM domestic_order_lines LEFT JOIN board_lines USING (id_documento, posicion)
