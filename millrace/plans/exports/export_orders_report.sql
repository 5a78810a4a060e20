-- uses: export_lines_clean, export_blocked_volume, export_line_stage, export_planning_compliance
-- uses: first_sea_transport, export_order_status, export_shipment_progress
SELECT export_lines.*, cta_ped_m3_b, origen_m3_b, motivo_rechazo_vbap, estado_posicion,
       transporte_planificacion, fecha_creacion_transporte, dias_desvio_planificacion, cumplimiento_planificacion,
       estado_pedido, export_shipment_progress.* EXCLUDE (vbeln)
FROM export_lines
NATURAL JOIN export_lines_clean
NATURAL JOIN export_blocked_volume
NATURAL JOIN export_line_stage
NATURAL JOIN export_planning_compliance
JOIN export_order_status USING (vbeln)
JOIN export_shipment_progress USING (vbeln)
LEFT JOIN first_sea_transport USING (vbeln, posnr)
