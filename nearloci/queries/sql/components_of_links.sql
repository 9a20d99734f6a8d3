-- The least node that each row of "nodes" reaches through the pairs a, b of "links", which go both ways.
WITH RECURSIVE reached(node, component) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT b, component FROM reached JOIN links ON a = node WHERE component < b
)
SELECT node, min(component) AS component FROM reached GROUP BY node
