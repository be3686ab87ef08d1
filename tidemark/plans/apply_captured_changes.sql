-- payments rebuilt from their row events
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
),
w AS (
    SELECT *, CASE op WHEN 'D' THEN 0 WHEN 'I' THEN 1 ELSE 2 END AS op_rank
    FROM captured
    WHERE op IN ('I', 'U', 'D') AND payment_id IS NOT NULL
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY payment_id, op = 'U'
                           ORDER BY change_time DESC, change_seq DESC NULLS LAST, op_rank DESC) AS rn_id,
        row_number() OVER (PARTITION BY payment_id, op = 'D'
                           ORDER BY change_time DESC, change_seq DESC NULLS LAST, op_rank DESC,
                                    booking_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, state DESC NULLS LAST) AS rn_row
    FROM w
), last_id AS (
    SELECT payment_id, op FROM ranked WHERE op <> 'U' AND rn_id = 1
), last_row AS (
    SELECT * FROM ranked WHERE op <> 'D' AND rn_row = 1
), all_keys AS (
    SELECT DISTINCT payment_id FROM w
)
SELECT k.payment_id,
    r.booking_id,
    r.amount,
    r.currency,
    r.state
FROM all_keys k
LEFT JOIN last_id i ON i.payment_id = k.payment_id
LEFT JOIN last_row r ON r.payment_id = k.payment_id
WHERE CASE WHEN i.op IS NOT NULL THEN i.op = 'I' ELSE false END
