-- Rows failing each data-quality check.
WITH c AS (
  SELECT *, CASE WHEN isfinite(lat) THEN CAST(trunc(lat * 1000) AS INTEGER) END AS y,
         CASE WHEN isfinite(lon) THEN CAST(trunc(lon * 1000) AS INTEGER) END AS x,
         coalesce(isfinite(lat) AND isfinite(lon), false) AS fin
  FROM pings
)
SELECT 'null_order_id' AS "check", count(*) FILTER (WHERE order_id IS NULL) AS n_rows FROM c
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM c
UNION ALL SELECT 'null_coordinate', count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) FROM c
UNION ALL SELECT 'non_finite_coordinate', count(*) FILTER (WHERE NOT isfinite(lat) OR NOT isfinite(lon)) FROM c
UNION ALL SELECT 'zero_fix', count(*) FILTER (WHERE lat = 0 AND lon = 0) FROM c
UNION ALL SELECT 'swapped_axes', count(*) FILTER (WHERE fin AND NOT (lat = 0 AND lon = 0) AND (lat > 90 OR lon < 90)) FROM c
UNION ALL SELECT 'outside_grid', count(*) FILTER (WHERE order_id IS NOT NULL AND ts IS NOT NULL AND fin
                                               AND NOT (y BETWEEN 34200 AND 34290 AND x BETWEEN 108910 AND 109000)) FROM c
UNION ALL SELECT 'arrived_before_fix', count(*) FILTER (WHERE recv_ts < ts) FROM c
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM pings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pings))
