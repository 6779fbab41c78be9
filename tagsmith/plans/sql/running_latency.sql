-- Running count, total and mean latency per consumer in order of receipt,
-- over the responses that carry a numeric send time (as message_latency.sql).
WITH latency AS (
  WITH parsed AS (
    SELECT delivery_id, consumer, received_at, value,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                THEN json_type(value::JSON, '$.timestamp') END AS ts_type,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                THEN json_extract_string(value::JSON, '$.timestamp') END AS ts_text
    FROM responses
  ), stamped AS (
    SELECT delivery_id, consumer, received_at,
           CAST(round(TRY_CAST(TRY_CAST(trim(ts_text) AS DOUBLE) AS DECIMAL(38, 6)) * 1000000) AS BIGINT) AS approx_us,
           TRY_CAST(round(TRY_CAST(trim(ts_text) AS DECIMAL(38, 6)) * 1000000) AS BIGINT) AS plain_us
    FROM parsed
    WHERE ts_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  )
  SELECT delivery_id, consumer, coalesce(plain_us, approx_us) AS sent_us,
         epoch_us(received_at) AS received_us,
         epoch_us(received_at) - coalesce(plain_us, approx_us) AS latency_us
  FROM stamped
  WHERE coalesce(plain_us, approx_us) IS NOT NULL
)
SELECT consumer, delivery_id,
       row_number() OVER w AS n,
       CAST(sum(latency_us) OVER w AS BIGINT) AS total_us,
       CAST(sum(latency_us) OVER w AS DOUBLE) / row_number() OVER w AS mean_us
FROM latency
WINDOW w AS (PARTITION BY consumer ORDER BY received_us, delivery_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
