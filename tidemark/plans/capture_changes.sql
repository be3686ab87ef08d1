-- the change log made from payment row events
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
)
SELECT * FROM captured
