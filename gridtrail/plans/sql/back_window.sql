-- Last two compressed entries per axis.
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
), compressed AS (
  SELECT trip_id,
         coalesce(list(y / 1000.0 ORDER BY rn) FILTER (WHERE py IS NOT NULL AND (py <> y OR px <> x)), []) AS path_lat,
         coalesce(list(x / 1000.0 ORDER BY rn) FILTER (WHERE py IS NOT NULL AND (py <> y OR px <> x)), []) AS path_lon,
         arg_max(lat, rn) AS label_lat, arg_max(lon, rn) AS label_lon,
         CAST(count(*) FILTER (WHERE py IS NOT NULL AND (py <> y OR px <> x)) AS INTEGER) AS length
  FROM marked GROUP BY trip_id
)
SELECT trip_id, 'lat' AS axis, path_lat[greatest(len(path_lat) - 1, 1):len(path_lat)] AS "values" FROM compressed
UNION ALL SELECT trip_id, 'lon', path_lon[greatest(len(path_lon) - 1, 1):len(path_lon)] FROM compressed
