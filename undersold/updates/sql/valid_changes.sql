SELECT DISTINCT * EXCLUDE (received_at), lower(record_status) = 'd' AS is_deleted
FROM price_paid_updates
WHERE lower(record_status) IN ('a', 'c', 'd')
