-- Rows and columns of each landed text table.
SELECT 'landed_airlines' AS table_name, (SELECT count(*) FROM landed_airlines) AS row_count,
       (SELECT CAST(count(*) AS INT) FROM information_schema.columns WHERE table_name = 'landed_airlines') AS column_count
UNION ALL
SELECT 'landed_airports', (SELECT count(*) FROM landed_airports),
       (SELECT CAST(count(*) AS INT) FROM information_schema.columns WHERE table_name = 'landed_airports')
UNION ALL
SELECT 'landed_flights', (SELECT count(*) FROM landed_flights),
       (SELECT CAST(count(*) AS INT) FROM information_schema.columns WHERE table_name = 'landed_flights')
