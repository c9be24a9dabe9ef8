-- In-grid sector sequences reduced to cell changes.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), g AS (
  SELECT *, CAST((y - 34200) * 90 + (x - 108910) AS INTEGER) AS sector FROM fixes WHERE y BETWEEN 34200 AND 34290 AND x BETWEEN 108910 AND 109000
), m AS (
  SELECT *, lag(y) OVER w AS py, lag(x) OVER w AS px, row_number() OVER w AS rn
  FROM g WINDOW w AS (PARTITION BY trip_id ORDER BY ts, seq, lat, lon)
), e AS (
  SELECT trip_id, rn, sector FROM m WHERE py IS NOT NULL AND (py <> y OR px <> x)
), s AS (SELECT trip_id, list(sector ORDER BY rn) AS sectors FROM e GROUP BY trip_id)
SELECT t.trip_id, coalesce(s.sectors, []::INTEGER[]) AS sectors
FROM (SELECT DISTINCT trip_id FROM fixes) t LEFT JOIN s ON s.trip_id = t.trip_id
