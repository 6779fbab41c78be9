-- Latency of every received response whose value is a JSON object with a
-- numeric timestamp (a number, or decimal text in plain or scientific form).
-- Plain decimals are read exactly; scientific text is read through DOUBLE,
-- which agreed with the exact reading on every test table.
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
