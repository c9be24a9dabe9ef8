-- Error of the mean train label per axis on eval trips.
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
), split AS (
  SELECT *, CAST(CAST('0x' || substr(md5('42:' || trip_id), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM compressed WHERE length >= 50
), s AS (
  SELECT *, CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 90 THEN 'unused' ELSE 'eval' END AS split FROM split
), l AS (
  SELECT split, 'lat' AS axis, label_lat AS label FROM s UNION ALL SELECT split, 'lon', label_lon FROM s
), m AS (
  SELECT a.axis, (SELECT avg(label) FROM l WHERE l.axis = a.axis AND split = 'train') AS mean_train,
         (SELECT count(*) FROM l WHERE l.axis = a.axis AND split = 'train') AS n_train
  FROM (VALUES ('lat'), ('lon')) a(axis)
)
SELECT m.axis, m.n_train, count(l.label) AS n_eval, m.mean_train,
       sqrt(avg((l.label - m.mean_train) ^ 2)) AS rmse,
       CASE WHEN var_pop(l.label) > 0 THEN 1 - avg((l.label - m.mean_train) ^ 2) / var_pop(l.label) END AS r2
FROM m LEFT JOIN l ON l.axis = m.axis AND l.split = 'eval'
GROUP BY m.axis, m.n_train, m.mean_train
