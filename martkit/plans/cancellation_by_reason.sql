-- Cancellations per carrier code and reason, as a share of all the carrier's flights.
WITH t AS (SELECT airline, count(*) AS n FROM flights GROUP BY airline)
SELECT f.airline, f.cancellation_reason, count(*) AS cancelled_flights,
       count(*)::DOUBLE / max(t.n) AS cancellation_rate
FROM flights f JOIN t ON f.airline IS NOT DISTINCT FROM t.airline
WHERE f.cancelled = 1 GROUP BY f.airline, f.cancellation_reason
