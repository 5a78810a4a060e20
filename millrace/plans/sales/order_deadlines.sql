-- uses: header_entries
SELECT id_documento,
       bill_to IN ('0007000001', '0007000002', '0007000003', '0007000004') IS TRUE AS cuenta_clave,
       CASE WHEN gwldt NOT IN (DATE '0001-01-01', DATE '9999-12-31')
            THEN (gwldt - to_years((year(gwldt) = 2027)::INTEGER))::DATE END AS gwldt_ajustado,
       if(cuenta_clave AND gwldt_ajustado - erdat BETWEEN 0 AND 360, gwldt_ajustado, erdat + 60) AS fecha_vigencia,
       coalesce(vdatu, erdat + 60) AS fecha_entrega_preferente_efectiva,
       fecha_vigencia - DATE '2026-10-21' AS plazo_restante,
       DATE '2026-10-21' - fecha_entrega_preferente_efectiva AS dias_atraso_preferente
FROM vbak JOIN header_entries ON id_documento = vbeln
