-- Reported route distances against the great-circle distance between the airports.
WITH r AS (SELECT origin_airport, destination_airport, min(distance) AS reported_min, max(distance) AS reported_max
           FROM flights GROUP BY ALL),
     g AS (SELECT r.*, 2 * 3958.8 * asin(sqrt(pow(sin(radians(CAST(d.latitude AS DOUBLE) - CAST(o.latitude AS DOUBLE)) / 2), 2)
                  + cos(radians(CAST(o.latitude AS DOUBLE))) * cos(radians(CAST(d.latitude AS DOUBLE)))
                  * pow(sin(radians(CAST(d.longitude AS DOUBLE) - CAST(o.longitude AS DOUBLE)) / 2), 2))) AS great_circle_miles
           FROM r JOIN airports o ON r.origin_airport = o.iata_code JOIN airports d ON r.destination_airport = d.iata_code
           WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL)
SELECT origin_airport, destination_airport, reported_min, reported_max, great_circle_miles,
       CASE WHEN great_circle_miles <> 0 THEN reported_max / great_circle_miles END AS ratio
FROM g
