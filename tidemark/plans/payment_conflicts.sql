-- captured payment changes that a strict replay onto an empty table aborts on
WITH captured AS (
    SELECT 'I' AS op, event_time AS change_time, event_seq AS change_seq, after.payment_id AS payment_id,
        after.booking_id AS booking_id, after.amount AS amount, after.currency AS currency, after.state AS state
    FROM payment_events WHERE before IS NULL AND after IS NOT NULL
    UNION ALL
    SELECT 'U', event_time, event_seq, after.payment_id, after.booking_id, after.amount, after.currency, after.state
    FROM payment_events
    WHERE before IS NOT NULL AND after IS NOT NULL AND before.payment_id IS NOT DISTINCT FROM after.payment_id
    UNION ALL
    SELECT 'D', event_time, event_seq, before.payment_id, NULL, NULL, NULL, NULL
    FROM payment_events
    WHERE before IS NOT NULL AND (after IS NULL OR before.payment_id IS DISTINCT FROM after.payment_id)
    UNION ALL
    SELECT 'I', event_time, event_seq, after.payment_id, after.booking_id, after.amount, after.currency, after.state
    FROM payment_events
    WHERE before IS NOT NULL AND after IS NOT NULL AND before.payment_id IS DISTINCT FROM after.payment_id
), w AS (
    SELECT * FROM captured
), ids AS (
    SELECT *, lag(op) OVER (PARTITION BY payment_id
                            ORDER BY change_time, change_seq NULLS FIRST, CASE op WHEN 'D' THEN 0 ELSE 1 END) AS prev
    FROM w WHERE op IN ('I', 'D') AND payment_id IS NOT NULL
)
SELECT 'unknown_op' AS kind, op, payment_id, change_time, change_seq FROM w
WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
UNION ALL
SELECT 'null_key', op, payment_id, change_time, change_seq FROM w WHERE payment_id IS NULL
UNION ALL
SELECT 'repeated_change', op, payment_id, change_time, change_seq
FROM (SELECT *, count(*) OVER (PARTITION BY payment_id, change_time, change_seq) AS c FROM w) WHERE c > 1
UNION ALL
SELECT 'insert_on_live_key', op, payment_id, change_time, change_seq FROM ids WHERE op = 'I' AND prev = 'I'
