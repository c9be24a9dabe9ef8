-- Clean fixes whose truncated cell is inside the grid.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
)
SELECT trip_id, ts, seq, lat, lon FROM fixes
WHERE y BETWEEN 34200 AND 34290 AND x BETWEEN 108910 AND 109000
