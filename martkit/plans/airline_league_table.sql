-- Carriers ranked by on-time arrival rate, densely.
WITH s AS (SELECT airline, count(*) AS completed, count(*) FILTER (WHERE arrival_delay < 15)::DOUBLE / count(*) AS on_time_rate
           FROM flights WHERE coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE)
           GROUP BY airline)
SELECT l.iata_code, l.airline, s.completed, s.on_time_rate,
       CAST(dense_rank() OVER (ORDER BY s.on_time_rate DESC) AS INT) AS league_rank
FROM airlines l JOIN s ON l.iata_code = s.airline
