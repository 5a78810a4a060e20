-- uses: material_attribute_levels, modal_hierarchy, white_space
WITH pairs AS (
    SELECT material, unnest([2, 3, 4])::BIGINT AS nivel, unnest([nivel_2, nivel_3, nivel_4]) AS valor_zrc,
           unnest([familia, subfamilia, marca]) AS written
    FROM (SELECT *, ltrim(trim(material, (FROM white_space)), '0') AS matnr_norm FROM material_attribute_levels)
    LEFT JOIN modal_hierarchy USING (matnr_norm)
)
SELECT *, if(valor_atributo IS NULL, 'SOLO_ZRC', if(valor_zrc IS NULL, 'SOLO_ATRIBUTO', 'DIFIERE')) AS resultado
FROM (SELECT * EXCLUDE (written), nullif(trim(written, (FROM white_space)), '') AS valor_atributo FROM pairs)
WHERE upper(valor_zrc) IS DISTINCT FROM upper(valor_atributo)
