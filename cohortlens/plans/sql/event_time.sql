-- Base event time falls back to the repeated column; the final one uses the primary only.
SELECT row_id, coalesce(delivery_time, delivery_time_1) AS event_time_base, delivery_time AS event_time_final
FROM birth_records ORDER BY row_id
