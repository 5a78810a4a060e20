-- uses: hierarchy_rows
SELECT DISTINCT ON (matnr_norm) * EXCLUDE (votes),
       sum(votes) OVER (PARTITION BY matnr_norm)::BIGINT AS filas, votes AS filas_modal
FROM (SELECT *, count(*) AS votes FROM hierarchy_rows GROUP BY ALL)
ORDER BY votes DESC, COLUMNS('nivel') NULLS FIRST
