-- uses: hierarchy_rows, warehouse_units, white_space
SELECT mtart AS tipo_material, count(*) AS materiales, count(*) FILTER (matnr ^@ '0') AS con_ceros,
       count(copies) AS en_zrc, coalesce(sum(copies), 0)::BIGINT AS filas_zrc,
       count(*) FILTER (branches > 1) AS en_conflicto,
       count(*) FILTER (in_warehouses > 0) AS con_stock, count(copies) FILTER (in_warehouses > 0) AS con_stock_en_zrc
FROM (SELECT *, ltrim(trim(matnr, (FROM white_space)), '0') AS matnr_norm FROM mara)
LEFT JOIN (
    SELECT matnr_norm, count(*) AS copies, count(DISTINCT [nivel_2, nivel_3]) AS branches FROM hierarchy_rows
    GROUP BY ALL
) USING (matnr_norm)
LEFT JOIN warehouse_units ON material = matnr
GROUP BY mtart
