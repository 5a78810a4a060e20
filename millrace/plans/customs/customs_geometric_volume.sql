-- uses: sized_declarations
SELECT numero_de_aceptacion, calmonth, descripcion, cantidad, espesor_mm, ancho_pulgadas, es_pie_lineal, m3_geometrico
FROM sized_declarations
