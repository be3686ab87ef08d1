-- log rows stamped earlier than a change with a smaller sequence
WITH r AS (
    SELECT DISTINCT booking_id, op, change_seq, change_time FROM booking_log WHERE change_seq IS NOT NULL
), a AS (
    SELECT *, max(change_time) OVER (ORDER BY change_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
    FROM r
)
SELECT booking_id, op, change_seq, change_time, ahead AS ahead_time,
    (epoch_us(ahead) - epoch_us(change_time)) // 1000000 AS lag_seconds
FROM a WHERE change_time < ahead
