-- Request values that arrived in two or more records.
SELECT value, count(*) AS records,
       arg_min(request_id, (broker_ts, request_id)) AS first_request_id,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM requests WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
