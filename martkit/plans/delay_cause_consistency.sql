-- Rows whose five cause delays disagree with their arrival delay.
WITH c AS (SELECT *, coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE) AS done,
                  (air_system_delay IS NULL OR security_delay IS NULL OR airline_delay IS NULL
                   OR late_aircraft_delay IS NULL OR weather_delay IS NULL) AS any_null,
                  (air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
                   OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL) AS any_set
           FROM flights)
SELECT 'causes_missing' AS issue, count(*) FILTER (WHERE done AND arrival_delay >= 15 AND any_null) AS flight_rows FROM c
UNION ALL SELECT 'causes_unexpected', count(*) FILTER (WHERE any_set AND NOT (done AND arrival_delay >= 15)) FROM c
UNION ALL SELECT 'causes_mismatch', count(*) FILTER (WHERE done AND NOT any_null AND air_system_delay + security_delay
          + airline_delay + late_aircraft_delay + weather_delay <> arrival_delay) FROM c
