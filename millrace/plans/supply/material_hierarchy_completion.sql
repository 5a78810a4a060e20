-- uses: material_attribute_levels, material_catalog, modal_hierarchy, white_space
WITH cleaned AS (
    SELECT material, ltrim(trim(material, characters), '0') AS matnr_norm,
           nullif(trim(COLUMNS('^(familia|subfamilia|marca)$'), characters), '') AS '\1',
           list_distinct(regexp_extract_all(upper(descripcion_material), '[^\t-\r\x{85}\pZ]+')) AS words
    FROM material_attribute_levels JOIN material_catalog USING (material), white_space
), recorded AS (
    SELECT material, words,
           CASE WHEN nivel_2 IS NOT NULL THEN 'ZRC' WHEN familia IS NOT NULL THEN 'ATRIBUTO' END AS fuente,
           CASE fuente WHEN 'ZRC' THEN [nivel_2, nivel_3, nivel_4]
                       WHEN 'ATRIBUTO' THEN [familia, subfamilia, marca] END AS levels
    FROM cleaned LEFT JOIN modal_hierarchy USING (matnr_norm)
), neighbours AS (
    SELECT own.material, other.levels AS voted,
           len(list_intersect(own.words, other.words)) / len(list_distinct(own.words || other.words)) AS similitud
    FROM recorded own, recorded other
    WHERE own.fuente IS NULL AND other.fuente = 'ZRC' AND len(own.words) > 0 AND similitud >= 0.5
    QUALIFY similitud = max(similitud) OVER (PARTITION BY own.material)
), guesses AS (
    SELECT DISTINCT ON (material) *, sum(votes) OVER (PARTITION BY material)::BIGINT AS vecinos
    FROM (SELECT *, count(*) AS votes FROM neighbours GROUP BY ALL)
    ORDER BY votes DESC, voted[1], voted[2] NULLS FIRST, voted[3] NULLS FIRST
)
SELECT material, coalesce(levels, voted)[1] AS nivel_2, coalesce(levels, voted)[2] AS nivel_3,
       coalesce(levels, voted)[3] AS nivel_4,
       coalesce(fuente, if(vecinos IS NULL, 'SIN_CLASIFICAR', 'NOMBRE')) AS fuente, similitud, vecinos
FROM recorded LEFT JOIN guesses USING (material)
