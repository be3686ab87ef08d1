-- bookings caught up from 2000-01-01 to the safe watermark at 2026-03-15 12:00:00
WITH marks AS (
    SELECT observed_at AS now, count(st) AS open_count,
        least(coalesce(min(st), date_trunc('second', observed_at)), date_trunc('second', observed_at))
            - INTERVAL 1 SECOND AS watermark
    FROM (SELECT observed_at, CASE WHEN regexp_full_match(start_time, '\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') AND CAST(substr(start_time, 16, 2) AS INT) < 60 THEN try_strptime('20' || substr(start_time, 7, 2) || '-' || substr(start_time, 1, 2) || '-' || substr(start_time, 4, 2) || ' ' || substr(start_time, 10, 8), '%Y-%m-%d %H:%M:%S') END AS st FROM open_txns)
    GROUP BY observed_at
),
wm AS (SELECT coalesce((SELECT watermark FROM marks WHERE now = TIMESTAMP '2026-03-15 12:00:00'), TIMESTAMP '2026-03-15 11:59:59') AS t),
w AS (
    SELECT *, CASE op WHEN 'D' THEN 0 WHEN 'I' THEN 1 ELSE 2 END AS op_rank
    FROM booking_log
    WHERE change_time > TIMESTAMP '2000-01-01 00:00:00' AND change_time <= (SELECT t FROM wm) AND op IN ('I', 'U', 'D') AND booking_id IS NOT NULL
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY booking_id, op = 'U'
                           ORDER BY change_time DESC, change_seq DESC NULLS LAST, op_rank DESC) AS rn_id,
        row_number() OVER (PARTITION BY booking_id, op = 'D'
                           ORDER BY change_time DESC, change_seq DESC NULLS LAST, op_rank DESC,
                                    guest_ref DESC NULLS LAST, status DESC NULLS LAST, room_code DESC NULLS LAST, amount DESC NULLS LAST, nightly_rate DESC NULLS LAST, check_in DESC NULLS LAST, nights DESC NULLS LAST, note DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn_row
    FROM w
), last_id AS (
    SELECT booking_id, op FROM ranked WHERE op <> 'U' AND rn_id = 1
), last_row AS (
    SELECT * FROM ranked WHERE op <> 'D' AND rn_row = 1
), all_keys AS (
    SELECT booking_id FROM bookings UNION SELECT DISTINCT booking_id FROM w
)
SELECT k.booking_id,
    CASE WHEN r.booking_id IS NOT NULL THEN r.guest_ref ELSE b.guest_ref END AS guest_ref,
    CASE WHEN r.booking_id IS NOT NULL THEN r.status ELSE b.status END AS status,
    CASE WHEN r.booking_id IS NOT NULL THEN r.room_code ELSE b.room_code END AS room_code,
    CASE WHEN r.booking_id IS NOT NULL THEN r.amount ELSE b.amount END AS amount,
    CASE WHEN r.booking_id IS NOT NULL THEN r.nightly_rate ELSE b.nightly_rate END AS nightly_rate,
    CASE WHEN r.booking_id IS NOT NULL THEN r.check_in ELSE b.check_in END AS check_in,
    CASE WHEN r.booking_id IS NOT NULL THEN r.nights ELSE b.nights END AS nights,
    CASE WHEN r.booking_id IS NOT NULL THEN r.note ELSE b.note END AS note,
    CASE WHEN r.booking_id IS NOT NULL THEN r.updated_at ELSE b.updated_at END AS updated_at
FROM all_keys k
LEFT JOIN bookings b ON b.booking_id = k.booking_id
LEFT JOIN last_id i ON i.booking_id = k.booking_id
LEFT JOIN last_row r ON r.booking_id = k.booking_id
WHERE CASE WHEN i.op IS NOT NULL THEN i.op = 'I' ELSE b.booking_id IS NOT NULL END
