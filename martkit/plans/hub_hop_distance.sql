-- Fewest legs from the busiest origin airport to every airport of the route network.
WITH RECURSIVE e AS (SELECT DISTINCT origin_airport AS a, destination_airport AS b FROM flights
                     WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL),
     nodes AS (SELECT a AS node FROM e UNION SELECT b FROM e),
     hub AS (SELECT origin_airport AS h FROM flights WHERE origin_airport IS NOT NULL
             GROUP BY origin_airport ORDER BY count(*) DESC, origin_airport LIMIT 1),
     bfs(node, hops) AS (SELECT h, 0 FROM hub
                         UNION SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON bfs.node = e.a WHERE bfs.hops < 64),
     best AS (SELECT node, min(hops) AS hops FROM bfs GROUP BY node)
SELECT n.node AS airport_code, (SELECT h FROM hub) AS hub, CAST(b.hops AS INT) AS hops
FROM nodes n LEFT JOIN best b ON n.node = b.node
