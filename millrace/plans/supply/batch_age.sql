WITH batches AS (
    SELECT DISTINCT ON (matnr, werks, lgort, charg) matnr, werks, lgort, charg,
           list_sum([clabs, cumlm, cinsm, ceinm, cspem, cretm])::DECIMAL(25, 3) AS cantidad
    FROM (SELECT *, unnest(mchb, max_depth := 2), generate_subscripts(mchb, 1) AS place FROM mard)
    WHERE charg <> ''
    ORDER BY place
), dates AS (
    SELECT batches.*,
           list_min([b.ersda FOR b IN mcha IF b.werks = batches.werks AND b.charg = batches.charg]) AS at_plant,
           list_min([b.ersda FOR b IN mch1 IF b.charg = batches.charg]) AS overall,
           (SELECT min(budat) FROM mseg WHERE mseg.matnr = batches.matnr AND mseg.charg = batches.charg) AS posted
    FROM batches LEFT JOIN mara USING (matnr)
    WHERE cantidad > 0
)
SELECT matnr, werks, lgort, charg, cantidad, coalesce(at_plant, overall, posted) AS fecha_lote,
       CASE fecha_lote WHEN at_plant THEN 'MCHA' WHEN overall THEN 'MCH1' WHEN posted THEN 'MSEG'
            ELSE 'SIN_FECHA' END AS fuente,
       DATE '2026-10-21' - fecha_lote AS antiguedad_dias
FROM dates
