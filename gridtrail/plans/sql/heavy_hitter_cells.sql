-- Cells with at least 0.03% of all clean fixes, exact counts.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), c AS (SELECT y, x, count(*) AS n_fixes FROM fixes GROUP BY y, x)
SELECT y, x, n_fixes FROM c WHERE n_fixes >= (SELECT sum(n_fixes) FROM c) * 0.0003
