-- The ten busiest source addresses among those with at least 1% of all requests.
WITH r AS (SELECT DISTINCT request_id, ip_address FROM requests),
     g AS (SELECT ip_address, count(*) AS c FROM r WHERE ip_address IS NOT NULL GROUP BY ip_address)
SELECT ip_address, CAST(c AS DOUBLE) AS requests_est FROM g
WHERE c >= 0.01 * (SELECT count(*) FROM r)
ORDER BY c DESC, ip_address LIMIT 10
