-- uses: customs_typed_load, white_space
-- Typed declarations with their size under both readings. All white space first becomes a plain space.
WITH spaced AS (
    SELECT *, nullif(trim(rut, (FROM white_space)), '') AS tax_id,
           translate(upper(descripcion), (FROM white_space), repeat(' ', 25)) AS text,
           trim(upper(unidad_de_medida), (FROM white_space)) AS unit,
           translate(upper(unidad_de_medida), (FROM white_space), repeat(' ', 25)) AS spaced_unit
    FROM customs_typed_load
), found AS (
    SELECT *,
           regexp_extract(text, '(\d+(?:[.,]\d+)?) *MM *X *(?:(?:(\d+) *[- ] *)?(\d+)/(\d+)|(\d+))',
                          ['mm', 'whole', 'above', 'below', 'plain']) AS new,
           regexp_extract(text, '\d *MM *X *(\d+)(?: *- *(\d+)/(\d+))?', ['whole', 'above', 'below']) AS old
    FROM spaced
), sizes AS (
    SELECT *, try_cast(replace(new.mm, ',', '.') AS DOUBLE) AS espesor_mm,
           coalesce(
               try_cast(new.plain AS DOUBLE),
               ('0' || new.whole)::DOUBLE + try_cast(new.above AS DOUBLE) / nullif(try_cast(new.below AS DOUBLE), 0)
           ) AS ancho_pulgadas,
           try_cast(old.whole AS DOUBLE)
               + if(old.above = '', 0, try_cast(old.above AS DOUBLE) / nullif(try_cast(old.below AS DOUBLE), 0))
               AS ancho_anterior,
           (unit IN ('LF', 'PLF') OR contains(unit, 'PIE LI') OR regexp_matches(spaced_unit, 'P[IE]{2}L? *LIN')) IS TRUE
               AS es_pie_lineal,
           CASE WHEN es_pie_lineal THEN cantidad * 0.3048 * espesor_mm / 1000 * 0.0254 END AS m3_per_inch
    FROM found
)
SELECT *, nullif(greatest(m3_per_inch * ancho_pulgadas, 0), 0) AS m3_geometrico,
       nullif(greatest(m3_per_inch * ancho_anterior, 0), 0) AS m3_anterior
FROM sizes
