SELECT vbeln AS id_documento, posnr AS posicion, bstnk AS oc_cliente,
       erdat AS fecha_creacion, gwldt AS fecha_garantia, vdatu AS fecha_entrega_preferente,
       vkgrp AS grupo_vendedores, vtweg AS canal_distribucion, spart AS sector, lifsk AS bloqueo_entrega,
       cmgst AS status_credito,
       coalesce(MAP {'A': 'OK', 'B': 'Bloqueado', 'D': 'Liberado'}[cmgst], cmgst) AS descripcion_status_credito,
       matnr AS material, kwmeng AS cantidad_venta, vrkme AS um_venta, abgru AS motivo_rechazo, werks AS centro_vbap,
       (netwr * 100)::DECIMAL(25, 2) AS valor_neto_clp
FROM vbap JOIN vbak USING (vbeln)
WHERE auart = 'ZPN' AND vkorg = 'CL11'
  AND erdat BETWEEN DATE '2026-01-01' AND DATE '2026-10-20' AND gwldt IS DISTINCT FROM erdat
