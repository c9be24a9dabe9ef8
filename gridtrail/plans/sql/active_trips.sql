-- Trips that overlap each minute between the first start and the last end.
WITH spans AS (
  SELECT order_id, date_trunc('minute', min(ts)) AS started, date_trunc('minute', max(ts)) AS ended
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
  GROUP BY order_id
), minutes AS (
  SELECT unnest(generate_series(min(started), max(ended), INTERVAL 1 MINUTE)) AS minute FROM spans
)
SELECT minute, count(*) AS n_active, count(*) FILTER (WHERE started = minute) AS n_started,
       count(*) FILTER (WHERE ended = minute) AS n_ended
FROM minutes JOIN spans ON minute BETWEEN started AND ended
GROUP BY minute
