-- Sector of each trip's destination cell, unchecked, with an in-grid flag.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), ends AS (
  SELECT trip_id,
         arg_min(y, (ts, seq, lat, lon)) AS oy, arg_min(x, (ts, seq, lat, lon)) AS ox,
         arg_max(y, (ts, seq, lat, lon)) AS dy, arg_max(x, (ts, seq, lat, lon)) AS dx
  FROM fixes GROUP BY trip_id
)
SELECT trip_id, CAST((dy - 34200) * 90 + (dx - 108910) AS INTEGER) AS sector,
       (dy BETWEEN 34200 AND 34290 AND dx BETWEEN 108910 AND 109000) AS in_grid
FROM ends
