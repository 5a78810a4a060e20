-- uses: line_fulfillment, order_deadlines
WITH bands(categoria_cumplimiento, above, up_to, label, position) AS (VALUES
    ('Atrasado en curso', 60, NULL, 'Menos de -60 días', 1), ('Atrasado en curso', 45, 60, '-60 a -45 días', 2),
    ('Atrasado en curso', 30, 45, '-45 a -30 días', 3), ('Atrasado en curso', 15, 30, '-30 a -15 días', 4),
    ('Atrasado en curso', 7, 15, '-15 a -7 días', 5), ('Atrasado en curso', NULL, 7, '-7 a 0 días', 6),
    ('Pendiente', NULL, 7, '0-7 días', 7), ('Pendiente', 7, 15, '7-15 días', 8),
    ('Pendiente', 15, 30, '15-30 días', 9), ('Pendiente', 30, 45, '30-45 días', 10),
    ('Pendiente', 45, 60, '45-60 días', 11), ('Pendiente', 60, NULL, 'Más de 60 días', 12)
)
SELECT id_documento, posicion,
       if(categoria_cumplimiento = 'Pendiente', plazo_restante, dias_atraso_preferente) AS dias,
       label AS segmento_dias_vigencia, position::BIGINT AS orden_segmento_dias_vigencia
FROM line_fulfillment JOIN order_deadlines USING (id_documento) JOIN bands USING (categoria_cumplimiento)
WHERE (dias > above) IS NOT FALSE AND (dias <= up_to) IS NOT FALSE
