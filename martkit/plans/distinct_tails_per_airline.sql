-- Per carrier code: flights rows and distinct tail numbers.
SELECT airline, count(*) AS flight_rows, count(DISTINCT tail_number) AS distinct_tails FROM flights GROUP BY airline
