-- Trips with times shared by different positions.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), t AS (
  SELECT trip_id, ts FROM fixes GROUP BY trip_id, ts HAVING count(DISTINCT (lat, lon)) > 1
)
SELECT trip_id, count(*) AS n_tied_ts FROM t GROUP BY trip_id
