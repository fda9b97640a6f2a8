-- Departures and mean departure delay per origin airport and scheduled hour (2400 is hour 0).
SELECT origin_airport, CAST(floor(scheduled_departure / 100) % 24 AS INT) AS hour, count(*) AS departures,
       avg(departure_delay) FILTER (WHERE cancelled = 0) AS mean_departure_delay
FROM flights WHERE scheduled_departure IS NOT NULL GROUP BY ALL
