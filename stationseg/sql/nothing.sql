-- An empty common table expression, for queries that need no shared ones.
nothing AS (SELECT 1 AS one)
