WITH {typed_bookings}
SELECT * FROM typed
