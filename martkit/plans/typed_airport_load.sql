-- Landed airport text under the declared names and types; unreadable or oversized coordinates become NULL.
SELECT IATA_CODE AS iata_code, AIRPORT AS airport, CITY AS city, STATE AS state, COUNTRY AS country,
       CASE WHEN regexp_matches(LATITUDE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(round(TRY_CAST(trim(LATITUDE) AS DECIMAL(38,18)), 5) AS DECIMAL(8,5)) END AS latitude,
       CASE WHEN regexp_matches(LONGITUDE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(round(TRY_CAST(trim(LONGITUDE) AS DECIMAL(38,18)), 5) AS DECIMAL(10,5)) END AS longitude
FROM landed_airports
