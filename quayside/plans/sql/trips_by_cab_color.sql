WITH {typed_bookings}
SELECT lower(regexp_replace(cab_color, '^\s+|\s+$', '', 'g')) AS cab_color, count(*) AS trips FROM typed GROUP BY 1
