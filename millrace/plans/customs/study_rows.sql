-- uses: sized_declarations
-- The declarations of the whole market and of each studied firm, with the geometric volume that applies.
WITH named AS (
    SELECT *, upper(concat_ws(chr(10), importador, marca, variedad)) AS names FROM sized_declarations
)
SELECT 'market' AS study, m3_geometrico AS box, * FROM named
UNION ALL
SELECT 'single', m3_anterior, * FROM named WHERE rut_original ^@ '35000101' OR contains(names, 'ZORVANEL')
UNION ALL
SELECT 'multi', m3_geometrico, *
FROM named WHERE rut_original[:8] IN ('35000202', '35000303') OR contains(names, 'QUILBREX')
