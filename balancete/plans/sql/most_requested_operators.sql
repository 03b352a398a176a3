WITH r AS (SELECT DISTINCT * FROM lookup_requests WHERE endpoint IN ('detail', 'history')),
     k AS (SELECT regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj FROM r)
SELECT cnpj, count(*) AS requests
FROM k
WHERE regexp_full_match(cnpj, '[0-9]{14}')
GROUP BY cnpj
ORDER BY requests DESC, cnpj COLLATE "C"
LIMIT 10
