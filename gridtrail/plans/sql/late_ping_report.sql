-- Rows per lateness band.
WITH b AS (
  SELECT CASE WHEN ts IS NULL THEN 'unknown'
              WHEN epoch_us(recv_ts) - epoch_us(ts) < 0 THEN 'early'
              WHEN epoch_us(recv_ts) - epoch_us(ts) < 10000000 THEN '0s-10s'
              WHEN epoch_us(recv_ts) - epoch_us(ts) < 60000000 THEN '10s-1m'
              WHEN epoch_us(recv_ts) - epoch_us(ts) < 600000000 THEN '1m-10m'
              WHEN epoch_us(recv_ts) - epoch_us(ts) < 3600000000 THEN '10m-1h'
              WHEN epoch_us(recv_ts) - epoch_us(ts) < 86400000000 THEN '1h-1d'
              ELSE '1d+' END AS band
  FROM pings
), names(band) AS (VALUES ('unknown'), ('early'), ('0s-10s'), ('10s-1m'), ('1m-10m'), ('10m-1h'), ('1h-1d'), ('1d+'))
SELECT n.band, count(b.band) AS n_rows FROM names n LEFT JOIN b ON b.band = n.band GROUP BY n.band
