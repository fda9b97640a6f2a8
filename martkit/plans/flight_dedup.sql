-- Each distinct flights row once.
SELECT DISTINCT * FROM flights
