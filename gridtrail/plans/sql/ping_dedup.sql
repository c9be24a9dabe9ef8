-- Distinct fixes with their earliest arrival.
SELECT order_id, ts, lat, lon, seq, min(recv_ts) AS recv_ts FROM pings GROUP BY order_id, ts, lat, lon, seq
