-- Drop-off cells with twice the trips of an average cell, joined into zones where they touch.
WITH RECURSIVE fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), ends AS (
  SELECT arg_max(y, (ts, seq, lat, lon)) AS y, arg_max(x, (ts, seq, lat, lon)) AS x
  FROM fixes GROUP BY trip_id
), cells AS (
  SELECT y, x, count(*) AS n_trips FROM ends
  WHERE y BETWEEN 34200 AND 34290 AND x BETWEEN 108910 AND 109000 GROUP BY y, x
), busy AS (
  SELECT *, (y - 34200) * 91 + (x - 108910) AS number FROM cells
  WHERE n_trips * 8281 >= 2 * (SELECT sum(n_trips) FROM cells)
), reached AS (
  SELECT y, x, number FROM busy
  UNION
  SELECT b.y, b.x, r.number FROM reached r JOIN busy b ON abs(b.y - r.y) <= 1 AND abs(b.x - r.x) <= 1
), zones AS (
  SELECT y, x, CAST(min(number) AS INTEGER) AS zone FROM reached GROUP BY y, x
)
SELECT y, x, n_trips, zone, CAST(sum(n_trips) OVER (PARTITION BY zone) AS BIGINT) AS zone_trips
FROM busy JOIN zones USING (y, x)
