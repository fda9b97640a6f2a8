-- Mean arrival delay and late share of completed flights per carrier and day of week.
SELECT airline, day_of_week, count(*) AS completed, avg(arrival_delay) AS mean_arrival_delay,
       avg(CASE WHEN arrival_delay >= 15 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM flights WHERE coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE)
GROUP BY airline, day_of_week
