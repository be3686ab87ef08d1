-- log rows of (2000-01-01, 2026-03-15] that a strict replay aborts on
WITH w AS (
    SELECT * FROM booking_log
    WHERE change_time > TIMESTAMP '2000-01-01 00:00:00' AND change_time <= TIMESTAMP '2026-03-15 00:00:00'
), ids AS (
    SELECT *, lag(op) OVER (PARTITION BY booking_id
                            ORDER BY change_time, change_seq NULLS FIRST, CASE op WHEN 'D' THEN 0 ELSE 1 END) AS prev
    FROM w WHERE op IN ('I', 'D') AND booking_id IS NOT NULL
)
SELECT 'unknown_op' AS kind, op, booking_id, change_time, change_seq FROM w
WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
UNION ALL
SELECT 'null_key', op, booking_id, change_time, change_seq FROM w WHERE booking_id IS NULL
UNION ALL
SELECT 'repeated_change', op, booking_id, change_time, change_seq
FROM (SELECT *, count(*) OVER (PARTITION BY booking_id, change_time, change_seq) AS c FROM w) WHERE c > 1
UNION ALL
SELECT 'insert_on_live_key', op, booking_id, change_time, change_seq FROM ids
WHERE op = 'I' AND (prev = 'I' OR (prev IS NULL AND booking_id IN (SELECT booking_id FROM bookings)))
