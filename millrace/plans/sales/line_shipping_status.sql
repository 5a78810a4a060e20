-- uses: dated_lines
SELECT id_documento, posicion,
       CASE WHEN fecha_envio IS NOT NULL THEN 'Despachado'
            WHEN incoterm IN ('CCR', 'CIR') THEN 'Cliente retira'
            ELSE if(fecha_creacion_entrega IS NULL, 'No planificado', 'Planificado') END AS estado_envio,
       CASE WHEN fecha_envio IS NOT NULL
           THEN if(fecha_envio > fecha_entrega_preferente_efectiva, 'Atrasado', 'A tiempo')
            WHEN dias_atraso_preferente > 0 THEN 'No enviado' END AS envio_a_tiempo
FROM dated_lines
