-- Each distinct streamed flight row once, once the stream is caught up.
SELECT DISTINCT * FROM flights
