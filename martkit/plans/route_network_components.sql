-- Connected parts of the route network (direction ignored): smallest code and size of each airport's part.
WITH RECURSIVE e AS (SELECT DISTINCT origin_airport AS a, destination_airport AS b FROM flights
                     WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
                     UNION SELECT DISTINCT destination_airport, origin_airport FROM flights
                     WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL),
     reach(node, other) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a),
     comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
SELECT node AS airport_code, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
