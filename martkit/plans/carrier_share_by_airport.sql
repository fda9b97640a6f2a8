-- Per origin airport: departures, carriers, the dominant carrier and its share.
WITH p AS (SELECT origin_airport, airline, count(*) AS n FROM flights GROUP BY origin_airport, airline),
     t AS (SELECT origin_airport, sum(n) AS departures, count(airline) AS carriers FROM p GROUP BY origin_airport),
     b AS (SELECT origin_airport, airline, n, row_number() OVER (PARTITION BY origin_airport ORDER BY n DESC, airline) AS r
           FROM p WHERE airline IS NOT NULL)
SELECT t.origin_airport, CAST(t.departures AS BIGINT) AS departures, t.carriers, b.airline AS top_airline,
       b.n::DOUBLE / t.departures AS top_share
FROM t LEFT JOIN b ON t.origin_airport IS NOT DISTINCT FROM b.origin_airport AND b.r = 1
