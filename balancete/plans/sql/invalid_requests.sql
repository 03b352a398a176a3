WITH r AS (SELECT DISTINCT * FROM lookup_requests WHERE endpoint = 'list')
SELECT request_id,
       CASE WHEN page IS NOT NULL AND page < 1 THEN 'page'
            WHEN page_size IS NOT NULL AND NOT page_size BETWEEN 1 AND 100 THEN 'page_size'
            WHEN situacao IS NOT NULL AND situacao NOT IN ('ATIVA', 'CANCELADA') THEN 'situacao' END AS reason
FROM r
WHERE (page IS NOT NULL AND page < 1)
   OR (page_size IS NOT NULL AND NOT page_size BETWEEN 1 AND 100)
   OR (situacao IS NOT NULL AND situacao NOT IN ('ATIVA', 'CANCELADA'))
