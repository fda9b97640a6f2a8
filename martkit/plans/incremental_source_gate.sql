-- Unknown carrier and airport codes by flight date, and over all flights up to it.
WITH loaded AS (
    SELECT CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                THEN try_cast(concat_ws('-', year, month, day) AS DATE) END AS load_date,
           airline, origin_airport, destination_airport
    FROM flights
), checked AS (
    SELECT load_date, 5 AS position, 'airline' AS column_name, airline AS code,
           airline NOT IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL) AS bad FROM loaded
    UNION ALL
    SELECT load_date, 6, 'origin_airport', origin_airport,
           origin_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) FROM loaded
    UNION ALL
    SELECT load_date, 7, 'destination_airport', destination_airport,
           destination_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) FROM loaded
), by_load AS (
    SELECT load_date, position, column_name, count(*) AS load_rows, count(*) FILTER (WHERE bad) AS load_unexpected,
           list(DISTINCT code) FILTER (WHERE bad) AS codes
    FROM checked GROUP BY ALL
), running AS (
    SELECT *, sum(load_rows) OVER w AS row_count, sum(load_unexpected) OVER w AS unexpected_count, list(codes) OVER w AS seen
    FROM by_load WINDOW w AS (PARTITION BY position ORDER BY load_date NULLS LAST)
)
SELECT load_date, position, column_name, load_rows, load_unexpected, CAST(row_count AS BIGINT) AS row_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count, unexpected_count = 0 AS success,
       coalesce(list_sort(list_distinct(flatten(seen)))[1:20], []) AS sample
FROM running
