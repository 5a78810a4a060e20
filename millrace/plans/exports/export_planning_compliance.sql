-- uses: export_lines_clean, export_line_stage, first_sea_transport
SELECT documento_de_ventas, posicion_ped_venta,
       coalesce(
           exemption,
           CASE WHEN planned IS NULL THEN if(days IS NULL, 'Sin programar', 'Sin programar con retraso') END,
           ['Programado anticipado', 'Programado a tiempo', 'Programado con retraso'][sign(days) + 2]
       ) AS cumplimiento_planificacion,
       CASE WHEN exemption IS NULL THEN days END AS dias_desvio_planificacion
FROM (
    SELECT *, fecha_creacion_transporte AS planned,
           CASE WHEN estado_posicion = 'Rechazado' THEN 'No aplica (rechazado)'
                WHEN es_camion THEN 'No aplica (camión)'
                WHEN es_bloqueo_credito THEN 'No aplica (bloqueo crédito)'
                WHEN fecha_ventana_min IS NULL THEN 'Sin fecha comprometida' END AS exemption,
           CASE WHEN planned IS NULL THEN nullif(greatest(DATE '2026-10-21' - fecha_comprometida, 0), 0)
                WHEN planned < fecha_ventana_min THEN planned - fecha_ventana_min
                ELSE greatest(planned - fecha_comprometida, 0) END AS days
    FROM export_lines_clean NATURAL JOIN export_line_stage LEFT JOIN first_sea_transport USING (vbeln, posnr)
)
