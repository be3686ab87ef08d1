-- bookings for which a check constraint is false
SELECT booking_id, 'bookings_amount_check' AS constraint_name FROM bookings WHERE amount < 0
UNION ALL
SELECT booking_id, 'bookings_status_check' FROM bookings
WHERE status NOT IN ('CONFIRMED', 'CANCELLED', 'HELD', 'NO SHOW', 'CHECKED IN')
