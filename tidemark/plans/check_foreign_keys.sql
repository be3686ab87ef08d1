-- payments naming a booking that does not exist
SELECT DISTINCT event_seq, after.payment_id AS payment_id, after.booking_id AS booking_id
FROM payment_events
WHERE after IS NOT NULL AND after.booking_id IS NOT NULL
  AND after.booking_id NOT IN (SELECT booking_id FROM bookings)
