-- uses: export_line_stage, matched_export_lines, stock_buckets, volume_candidates
-- All of the production plan but its pieces, of which many choices are equally good.
WITH demand AS (
    SELECT matnr, fecha_comprometida, sum(producir_m3) AS demanda_m3
    FROM matched_export_lines JOIN export_line_stage USING (documento_de_ventas, posicion_ped_venta)
    WHERE producir_m3 > 0 AND estado_posicion IN ('Recibido', 'En producción')
    GROUP BY ALL
), stock AS (
    SELECT matnr, (greatest(un_logistica_tcds + un_logistica_tcdc + un_logistica_tcd4, 0) * 10000)::HUGEINT AS scaled,
           round((scaled * num // den)::DECIMAL(30, 0) * 0.0001, 3) AS stock_m3
    FROM stock_buckets JOIN volume_candidates ON material = matnr AND chosen
), needs AS (
    SELECT *, sum(demanda_m3) OVER (PARTITION BY matnr ORDER BY fecha_comprometida) AS so_far,
           least(demanda_m3, greatest(so_far - greatest(stock_m3, 0), 0)) AS neto_m3
    FROM demand LEFT JOIN stock USING (matnr) LEFT JOIN mara USING (matnr)
), loads AS (
    SELECT *, sum(neto_m3) OVER (PARTITION BY mtart ORDER BY fecha_comprometida)
              / (SELECT sum(m3_dia) FROM production_lines line
                 WHERE activa AND m3_dia > 0 AND line.mtart = needs.mtart) AS days_of_work
    FROM needs
)
SELECT matnr AS material, fecha_comprometida, demanda_m3::DECIMAL(25, 3) AS demanda_m3,
       neto_m3::DECIMAL(25, 3) AS neto_m3, days_of_work IS NULL AS sin_linea,
       sign(days_of_work) * greatest(days_of_work - (fecha_comprometida - DATE '2026-10-20'), 0) AS atraso_dias
FROM loads
