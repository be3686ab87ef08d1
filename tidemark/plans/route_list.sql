-- the list partition of every booking by status
SELECT booking_id,
    CASE WHEN status IN ('CONFIRMED', 'HELD') THEN 'bookings_open'
         WHEN status IN ('CANCELLED', 'NO SHOW', 'CHECKED IN') THEN 'bookings_closed'
         ELSE 'bookings_other' END AS partition_name
FROM bookings
