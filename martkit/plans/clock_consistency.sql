-- Per carrier: rows with all departure figures, and those whose delay disagrees with the clock times.
WITH c AS (SELECT airline, scheduled_departure IS NOT NULL AND departure_time IS NOT NULL AND departure_delay IS NOT NULL AS checked,
                  (60 * floor(departure_time / 100) + departure_time % 100) - (60 * floor(scheduled_departure / 100)
                   + scheduled_departure % 100) - departure_delay AS gap
           FROM flights)
SELECT airline, count(*) FILTER (WHERE checked) AS checked_rows,
       count(*) FILTER (WHERE checked AND ((gap % 1440) + 1440) % 1440 <> 0) AS mismatched_rows
FROM c GROUP BY airline
