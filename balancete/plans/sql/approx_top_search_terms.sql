WITH r AS (SELECT DISTINCT * FROM lookup_requests WHERE endpoint = 'list'),
     t AS (SELECT lower(trim(q, $WS$)) AS term FROM r)
SELECT term, count(*) AS requests
FROM t
WHERE term IS NOT NULL AND term <> ''
GROUP BY term
ORDER BY requests DESC, term COLLATE "C"
LIMIT 20
