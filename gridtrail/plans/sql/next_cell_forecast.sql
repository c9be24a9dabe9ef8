-- Each next cell of evaluation trips from the longest context that train trips continue.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), marked AS (
  SELECT *, lag(y) OVER w AS py, lag(x) OVER w AS px, row_number() OVER w AS rn
  FROM fixes
  WINDOW w AS (PARTITION BY trip_id ORDER BY ts, seq, lat, lon)
), entries AS (
  SELECT trip_id, row_number() OVER t AS k, y, x, count(*) OVER (PARTITION BY trip_id) AS length,
         lag((y, x), 1) OVER t AS c1, lag((y, x), 2) OVER t AS c2, lag((y, x), 3) OVER t AS c3,
         CAST('0x' || substr(md5('42:' || trip_id), 1, 8) AS BIGINT) % 100 AS bucket
  FROM marked WHERE py IS NOT NULL AND (py <> y OR px <> x)
  WINDOW t AS (PARTITION BY trip_id ORDER BY rn)
), contexts AS (
  SELECT trip_id, k, y, x, bucket, n,
         CASE n WHEN 1 THEN [c1] WHEN 2 THEN [c2, c1] ELSE [c3, c2, c1] END AS context
  FROM entries, (VALUES (1), (2), (3)) AS sizes(n)
  WHERE length >= 50 AND k > n
), followers AS (
  SELECT context, y, x, count(*) AS times FROM contexts WHERE bucket < 70 GROUP BY ALL
), best AS (
  SELECT context, y, x FROM followers
  QUALIFY row_number() OVER (PARTITION BY context ORDER BY times DESC, y, x) = 1
), forecast AS (
  SELECT e.trip_id, e.k, e.y, e.x, CASE WHEN b.y IS NULL THEN 0 ELSE e.n END AS used, b.y AS fy, b.x AS fx
  FROM contexts e LEFT JOIN best b USING (context)
  WHERE e.bucket >= 90
  QUALIFY row_number() OVER (PARTITION BY e.trip_id, e.k ORDER BY used DESC, e.n) = 1
)
SELECT trip_id, CAST(used AS INTEGER) AS context_length, count(*) AS n_entries,
       count(*) FILTER (WHERE fy = y AND fx = x) AS n_right
FROM forecast GROUP BY ALL
