-- Fact rows per flight date (NULL date included).
SELECT date, count(*) AS fact_rows FROM fact GROUP BY date
