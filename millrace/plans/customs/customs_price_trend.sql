-- uses: customs_typed_load
WITH months AS (
    SELECT tipo_familia, pais_destino, periodo, fsum(us_fob) AS dollars, fsum(peso_neto) AS kilograms
    FROM customs_typed_load WHERE us_fob > 0 AND peso_neto > 0 GROUP BY ALL
)
SELECT tipo_familia, pais_destino, this.periodo, any_value(this.dollars / this.kilograms) AS fob_kg,
       fsum(other.dollars) FILTER (other.periodo > this.periodo - INTERVAL 1 YEAR)
           / fsum(other.kilograms) FILTER (other.periodo > this.periodo - INTERVAL 1 YEAR) AS fob_kg_12m,
       fob_kg / any_value(other.dollars / other.kilograms) FILTER (other.periodo = this.periodo - INTERVAL 1 YEAR)
           AS indice_anual
FROM months this JOIN months other USING (tipo_familia, pais_destino)
WHERE other.periodo <= this.periodo
GROUP BY tipo_familia, pais_destino, this.periodo
