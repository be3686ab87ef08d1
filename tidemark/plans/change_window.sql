-- logged changes of (2026-03-07, 2026-03-15]
SELECT * FROM booking_log
WHERE change_time > TIMESTAMP '2026-03-07 00:00:00' AND change_time <= TIMESTAMP '2026-03-15 00:00:00'
