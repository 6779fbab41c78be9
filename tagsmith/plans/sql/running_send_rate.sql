-- Send rate so far at every 100th send of each producer.
WITH sends AS (SELECT DISTINCT * FROM send_log),
ranked AS (
  SELECT producer, epoch_us(sent_at) AS us,
         row_number() OVER (PARTITION BY producer ORDER BY sent_at, send_id) AS n,
         min(epoch_us(sent_at)) OVER (PARTITION BY producer) AS first_us
  FROM sends
)
SELECT producer, n, (us - first_us) / 1e6 AS seconds,
       CASE WHEN us = first_us THEN NULL ELSE n / ((us - first_us) / 1e6) END AS rate
FROM ranked WHERE n % 100 = 0
