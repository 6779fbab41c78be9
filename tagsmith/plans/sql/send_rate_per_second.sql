-- Sends and bytes per producer and whole UTC second.
WITH sends AS (SELECT DISTINCT * FROM send_log)
SELECT producer, date_trunc('second', sent_at) AS window_start,
       count(*) AS messages, sum(payload_bytes) AS bytes
FROM sends GROUP BY ALL
