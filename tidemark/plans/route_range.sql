-- the range partition of every booking by check-in
SELECT booking_id,
    CASE WHEN check_in < TIMESTAMP '2025-07-01 00:00:00' THEN 'bookings_old'
         WHEN check_in < TIMESTAMP '2026-01-01 00:00:00' THEN 'bookings_late_2025'
         ELSE 'bookings_new' END AS partition_name
FROM bookings
