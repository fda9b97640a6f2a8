-- Per aircraft and month: legs flown, airborne minutes and miles.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS fd FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)
SELECT tail_number, CAST(month(fd) AS INT) AS month, count(*) AS legs,
       CAST(coalesce(sum(air_time), 0) AS BIGINT) AS air_minutes, CAST(sum(distance) AS BIGINT) AS miles
FROM d WHERE fd IS NOT NULL AND tail_number IS NOT NULL AND cancelled IS DISTINCT FROM 1 GROUP BY ALL
