-- uses: place_buckets
SELECT matnr AS material, coalesce(sum(labst), 0) AS in_warehouses
FROM mard JOIN place_buckets USING (werks, lgort)
WHERE bucket ^@ 'logistica'
GROUP BY matnr
