-- One row per response record: its earliest delivery and the delivery count.
SELECT topic, "partition", "offset",
       arg_min(delivery_id, (received_at, delivery_id)) AS delivery_id,
       min(received_at) AS received_at, count(*) AS deliveries
FROM responses GROUP BY topic, "partition", "offset"
