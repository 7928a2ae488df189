-- Requests received more than an hour after they were sent.
WITH r AS (SELECT DISTINCT request_id, ts, received_at FROM requests)
SELECT request_id, ts, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM r WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000
