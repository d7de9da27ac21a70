WITH {typed_bookings}
SELECT lower(regexp_replace(customer_phone_os_version, '^\s+|\s+$', '', 'g')) AS os, count(*) AS total_bookings FROM typed GROUP BY 1
