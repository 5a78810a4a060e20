SELECT werks, entry_day - days_back::INTEGER AS desde, count(*) AS movimientos,
       coalesce(sum(menge), 0)::DECIMAL(25, 3) AS unidades, count(*) FILTER (entry_day > budat) AS tardios
FROM (
    SELECT *, make_timestamp(epoch_us(entered_at))::DATE AS entry_day, unnest(range(7)) AS days_back
    FROM (SELECT DISTINCT * FROM mseg WHERE bwart = '601' AND shkzg = 'H')
)
GROUP BY ALL
