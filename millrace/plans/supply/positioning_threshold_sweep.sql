-- uses: line_cover, line_fulfillment
SELECT umbral_pct, categoria_posicionamiento_stock, count(*) AS lineas,
       count(*) FILTER (categoria_cumplimiento IN ('Venta perdida', 'Atrasado en curso', 'Cumplido con atraso'))
           AS incumplidas,
       incumplidas / lineas AS tasa
FROM line_cover JOIN line_fulfillment USING (id_documento, posicion)
GROUP BY umbral_pct, categoria_posicionamiento_stock
