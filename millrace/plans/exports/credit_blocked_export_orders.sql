-- uses: export_lines_clean, export_blocked_volume
SELECT vbeln, count(*) AS posiciones_bloqueadas, count(*) - count(cta_ped_m3_b) AS posiciones_sin_volumen,
       coalesce(sum(cta_ped_m3_b), 0)::DECIMAL(25, 3) AS m3_bloqueado,
       min(fecha_comprometida) AS primera_fecha_comprometida,
       primera_fecha_comprometida - DATE '2026-10-21' AS dias_restantes
FROM export_lines_clean NATURAL JOIN export_blocked_volume
WHERE es_bloqueo_credito
GROUP BY vbeln
