-- uses: study_rows
SELECT periodo, anio, calmonth, rut, rut_original,
       if(tax_id IN ('35000202', '35000303'), 'RUT ' || tax_id,
          coalesce('otro RUT ' || tax_id, 'sin RUT') || ', nombre/marca QUILBREX') AS atribucion,
       importador, marca, pais_destino, tipo_familia, tipo_subfamilia, partida_arancelaria, descripcion,
       cantidad, unidad_de_medida, peso_neto, volumen_m3, us_fob,
       us_fob / nullif(volumen_m3, 0) AS fob_m3, us_fob / nullif(peso_neto, 0) AS fob_kg,
       via_de_transporte, aduana, numero_de_aceptacion, m3_geometrico
FROM study_rows
WHERE study = 'multi'
ORDER BY periodo, pais_destino NULLS LAST
