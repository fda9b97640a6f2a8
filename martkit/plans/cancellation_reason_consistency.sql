-- Rows whose cancellation flag and reason disagree, and rows with an unknown reason.
SELECT 'cancelled_without_reason' AS issue, count(*) FILTER (WHERE cancelled = 1 AND cancellation_reason IS NULL) AS flight_rows FROM flights
UNION ALL SELECT 'reason_without_cancellation', count(*) FILTER (WHERE cancelled IS DISTINCT FROM 1 AND cancellation_reason IS NOT NULL) FROM flights
UNION ALL SELECT 'unknown_reason', count(*) FILTER (WHERE cancellation_reason IS NOT NULL AND cancellation_reason NOT IN ('A', 'B', 'C', 'D')) FROM flights
