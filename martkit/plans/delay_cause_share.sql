-- Share of attributed delay minutes per cause, for every carrier-list row.
WITH s AS (SELECT airline, coalesce(sum(air_system_delay), 0) AS a, coalesce(sum(security_delay), 0) AS b,
                  coalesce(sum(airline_delay), 0) AS c, coalesce(sum(late_aircraft_delay), 0) AS d,
                  coalesce(sum(weather_delay), 0) AS e
           FROM flights WHERE airline IS NOT NULL GROUP BY airline),
     j AS (SELECT l.iata_code, l.airline, coalesce(a, 0) AS a, coalesce(b, 0) AS b, coalesce(c, 0) AS c,
                  coalesce(d, 0) AS d, coalesce(e, 0) AS e
           FROM airlines l LEFT JOIN s ON l.iata_code = s.airline)
SELECT iata_code, airline, CAST(a + b + c + d + e AS BIGINT) AS total_cause_minutes,
       CASE WHEN a + b + c + d + e <> 0 THEN a::DOUBLE / (a + b + c + d + e) END AS share_air_system,
       CASE WHEN a + b + c + d + e <> 0 THEN b::DOUBLE / (a + b + c + d + e) END AS share_security,
       CASE WHEN a + b + c + d + e <> 0 THEN c::DOUBLE / (a + b + c + d + e) END AS share_airline,
       CASE WHEN a + b + c + d + e <> 0 THEN d::DOUBLE / (a + b + c + d + e) END AS share_late_aircraft,
       CASE WHEN a + b + c + d + e <> 0 THEN e::DOUBLE / (a + b + c + d + e) END AS share_weather
FROM j
