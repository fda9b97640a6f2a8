-- Per carrier and delay cause, the minutes of each calendar month as twelve columns.
WITH d AS (SELECT *, CAST(month(TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)) AS INT) AS m FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
     l AS (SELECT airline, m, 'air_system_delay' AS cause, air_system_delay AS v FROM d WHERE m IS NOT NULL
           UNION ALL SELECT airline, m, 'security_delay', security_delay FROM d WHERE m IS NOT NULL
           UNION ALL SELECT airline, m, 'airline_delay', airline_delay FROM d WHERE m IS NOT NULL
           UNION ALL SELECT airline, m, 'late_aircraft_delay', late_aircraft_delay FROM d WHERE m IS NOT NULL
           UNION ALL SELECT airline, m, 'weather_delay', weather_delay FROM d WHERE m IS NOT NULL)
SELECT airline, cause,
       CAST(coalesce(sum(v) FILTER (WHERE m = 1), 0) AS BIGINT) AS m01, CAST(coalesce(sum(v) FILTER (WHERE m = 2), 0) AS BIGINT) AS m02,
       CAST(coalesce(sum(v) FILTER (WHERE m = 3), 0) AS BIGINT) AS m03, CAST(coalesce(sum(v) FILTER (WHERE m = 4), 0) AS BIGINT) AS m04,
       CAST(coalesce(sum(v) FILTER (WHERE m = 5), 0) AS BIGINT) AS m05, CAST(coalesce(sum(v) FILTER (WHERE m = 6), 0) AS BIGINT) AS m06,
       CAST(coalesce(sum(v) FILTER (WHERE m = 7), 0) AS BIGINT) AS m07, CAST(coalesce(sum(v) FILTER (WHERE m = 8), 0) AS BIGINT) AS m08,
       CAST(coalesce(sum(v) FILTER (WHERE m = 9), 0) AS BIGINT) AS m09, CAST(coalesce(sum(v) FILTER (WHERE m = 10), 0) AS BIGINT) AS m10,
       CAST(coalesce(sum(v) FILTER (WHERE m = 11), 0) AS BIGINT) AS m11, CAST(coalesce(sum(v) FILTER (WHERE m = 12), 0) AS BIGINT) AS m12
FROM l GROUP BY airline, cause
