-- keys inserted, updated, deleted or left without effect by replaying (2000-01-01, 2026-03-15]
WITH w AS (
    SELECT *, CASE op WHEN 'D' THEN 0 WHEN 'I' THEN 1 ELSE 2 END AS op_rank
    FROM booking_log
    WHERE change_time > TIMESTAMP '2000-01-01 00:00:00'
      AND change_time <= TIMESTAMP '2026-03-15 00:00:00'
      AND op IN ('I', 'U', 'D') AND booking_id IS NOT NULL
), last_id AS (
    SELECT booking_id, op FROM (
        SELECT booking_id, op, row_number() OVER (PARTITION BY booking_id
            ORDER BY change_time DESC, change_seq DESC NULLS LAST, op_rank DESC) AS rn
        FROM w WHERE op <> 'U') WHERE rn = 1
), changed AS (
    SELECT DISTINCT booking_id FROM w
), flagged AS (
    SELECT c.booking_id, i.op AS last_id, b.booking_id IS NOT NULL AS was
    FROM changed c
    LEFT JOIN last_id i ON i.booking_id = c.booking_id
    LEFT JOIN bookings b ON b.booking_id = c.booking_id
)
SELECT CASE WHEN was AND coalesce(last_id = 'I', was) THEN 'updated'
            WHEN was THEN 'deleted'
            WHEN coalesce(last_id = 'I', was) THEN 'inserted'
            ELSE 'no_effect' END AS outcome,
    count(*) AS keys
FROM flagged GROUP BY 1
