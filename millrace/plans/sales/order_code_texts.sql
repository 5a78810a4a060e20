-- uses: code_texts
SELECT vbeln AS id_documento,
       (SELECT texto FROM code_texts WHERE tabla = 'tvgrt' AND codigo = vkgrp) AS descripcion_grupo_vendedores,
       (SELECT texto FROM code_texts WHERE tabla = 'tvtwt' AND codigo = vtweg) AS descripcion_canal,
       (SELECT texto FROM code_texts WHERE tabla = 'tspat' AND codigo = spart) AS descripcion_sector,
       (SELECT texto FROM code_texts WHERE tabla = 'tvlst' AND codigo = lifsk) AS descripcion_bloqueo_entrega
FROM vbak
