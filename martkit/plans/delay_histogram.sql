-- Completed flights per carrier in fifteen-minute arrival delay buckets, capped at 180.
SELECT airline, CAST(least(15 * floor(arrival_delay / 15), 180) AS INT) AS bucket_start, count(*) AS flights
FROM flights WHERE coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE) GROUP BY ALL
