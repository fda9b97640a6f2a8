-- Exact median and 90th percentile of arrival delay of completed flights per origin airport.
SELECT origin_airport, count(*) AS completed, quantile_cont(arrival_delay, 0.5) AS median_delay,
       quantile_cont(arrival_delay, 0.9) AS p90_delay
FROM flights WHERE coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE)
GROUP BY origin_airport
