-- The raw feed projected to trip columns, nothing dropped.
SELECT order_id AS trip_id, ts, seq, lat, lon FROM pings
