-- Messages, elapsed seconds and send rate per replay producer.
WITH sends AS (SELECT DISTINCT * FROM send_log),
per AS (
  SELECT producer, count(*) AS messages,
         (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6 AS seconds
  FROM sends GROUP BY producer
)
SELECT producer, messages, seconds,
       CASE WHEN seconds = 0 THEN NULL ELSE messages / seconds END AS rate
FROM per
