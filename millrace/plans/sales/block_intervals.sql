-- uses: white_space
WITH entries AS (
    SELECT vbeln, unnest(cdpos, max_depth := 2), generate_subscripts(cdpos, 1) AS place FROM vbak
), changes AS (
    SELECT *, coalesce(trim(value_new, (FROM white_space)), '') AS valor,
           row_number() OVER (PARTITION BY vbeln, fname ORDER BY changed_at, changenr NULLS FIRST, place) AS step
    FROM entries WHERE fname IN ('CMGST', 'LIFSK') AND changed_at IS NOT NULL
), real_changes AS (
    SELECT this.* FROM changes this ANTI JOIN changes previous
        ON (previous.vbeln, previous.fname, previous.valor, previous.step + 1)
         = (this.vbeln, this.fname, this.valor, this.step)
), spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY vbeln, fname ORDER BY step) AS fecha_fin FROM real_changes
)
SELECT vbeln AS id_documento, fname AS campo, row_number() OVER (PARTITION BY vbeln, fname ORDER BY step) AS secuencia,
       valor, changed_at AS fecha_inicio, fecha_fin, (epoch_us(fecha_fin) - epoch_us(changed_at)) // 1000000 AS segundos
FROM spans
WHERE if(fname = 'CMGST', valor = 'B', valor <> '')
