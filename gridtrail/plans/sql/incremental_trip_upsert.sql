-- Trip summaries after all daily upserts.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), marked AS (
  SELECT *, lag(y) OVER w AS py, lag(x) OVER w AS px,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY trip_id) AS n
  FROM fixes
  WINDOW w AS (PARTITION BY trip_id ORDER BY ts, seq, lat, lon)
)
SELECT trip_id, count(*) AS n_fixes, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(*) FILTER (WHERE py IS NOT NULL AND (py <> y OR px <> x)) AS INTEGER) AS length,
       count(*) FILTER (WHERE y BETWEEN 34200 AND 34290 AND x BETWEEN 108910 AND 109000) AS in_grid_fixes,
       arg_max(lat, rn) AS label_lat, arg_max(lon, rn) AS label_lon
FROM marked GROUP BY trip_id
