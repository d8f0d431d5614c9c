-- include: facts_clean scored_rows assembled
, pos AS (
  SELECT axis, reg_no, member_no, rid, i, features[i] AS x
  FROM (SELECT *, row_number() OVER () AS rid FROM asm) t,
       LATERAL (SELECT unnest(range(1, len(t.features) + 1)) AS i)
), rng AS (
  SELECT axis, i, min(x) AS lo, max(x) AS hi FROM pos GROUP BY axis, i
), scaled AS (
  SELECT p.axis, p.reg_no, p.member_no, p.rid, p.i,
         CASE WHEN r.hi = r.lo THEN 0.0 ELSE (p.x - r.lo) / (r.hi - r.lo) END AS s
  FROM pos p JOIN rng r ON p.axis = r.axis AND p.i = r.i
)
SELECT axis, reg_no, member_no, list(s ORDER BY i) AS scaled
FROM scaled GROUP BY axis, reg_no, member_no, rid
