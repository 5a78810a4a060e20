-- uses: header_entries
SELECT vbap.vbeln AS id_documento, posnr AS posicion,
       coalesce([t.bstkd_e FOR t IN vbkd IF t.posnr = vbap.posnr][1], customer_order) AS oc_cliente_posicion,
       incoterm AS incoterm_cabecera,
       vbep[list_grade_up([s.etenr FOR s IN vbep], 'ASC', 'NULLS FIRST')[1]].edatu AS primera_fecha
FROM vbap
LEFT JOIN vbak USING (vbeln)
LEFT JOIN header_entries ON header_entries.id_documento = vbap.vbeln
