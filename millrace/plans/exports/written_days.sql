-- The day that each date text in the sources stands for.
SELECT text, try_strptime(replace(text, '-', ''), '%Y%m%d')::DATE AS day
FROM (
    SELECT unnest([inic_pl_transporte, fecha_embarque_comprometida, fecha_embarque_minus_10_dias]) FROM export_lines
    UNION
    SELECT erdat FROM vttk
) texts(text)
WHERE regexp_full_match(text, '\d{8}|\d{4}-\d\d-\d\d') AND year(day) >= 1
