-- uses: order_deadlines
SELECT date_trunc('month', erdat)::DATE AS mes, vkgrp,
       CASE WHEN gwldt IS NULL THEN 'NULA'
            WHEN gwldt IN (DATE '0001-01-01', DATE '9999-12-31') THEN 'CENTINELA'
            WHEN gwldt = erdat THEN 'IGUAL_CREACION'
            WHEN gwldt_ajustado < erdat THEN 'ANTERIOR'
            WHEN gwldt_ajustado > erdat + 360 THEN 'LEJANA'
            ELSE if(year(gwldt) = 2027, 'CORREGIDA', 'VALIDA') END AS clase,
       count(*) AS pedidos
FROM vbak JOIN order_deadlines ON id_documento = vbeln
GROUP BY ALL
