-- The airport dimension: the airport list unchanged.
SELECT * FROM airports
