-- uses: warehouse
WITH members AS (
    SELECT o.archive, o.member FROM ll_members_ok o
    WHERE NOT EXISTS (
        SELECT 1 FROM ll_groups g WHERE g.archive = o.archive AND g.member = o.member
        GROUP BY g.archive, g.member HAVING sum(g.bad_lines + g.surplus_lines) > 0)
), counts AS (
    SELECT a.archive, a.member, count(*) AS lines,
           count(*) FILTER (WHERE coalesce(regexp_matches(a.descricao, 'EVENTOS|SINISTROS|ASSISTENC', 'i'), false)) AS expense_lines
    FROM ll_amounts a JOIN members USING (archive, member)
    GROUP BY a.archive, a.member
), c AS (
    SELECT *, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS x FROM wh_consolidated
), s AS (
    SELECT *,
           CASE WHEN regexp_full_match(x, '[0-9]{14}') THEN
               list_sum(list_transform(range(1, 13), lambda i: TRY_CAST(x[i] AS INT) * [5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11 END AS r1,
           CASE WHEN regexp_full_match(x, '[0-9]{14}') THEN
               list_sum(list_transform(range(1, 14), lambda i: TRY_CAST(x[i] AS INT) * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11 END AS r2
    FROM c
), v AS (
    SELECT CASE WHEN coalesce(trim(razao_social, $WS$), '') = '' THEN 'name'
                WHEN vl_saldo_final IS NULL OR vl_saldo_final < 0 THEN 'amount'
                WHEN NOT coalesce(regexp_full_match(x, '[0-9]{14}')
                         AND NOT regexp_full_match(x, '0{14}|1{14}|2{14}|3{14}|4{14}|5{14}|6{14}|7{14}|8{14}|9{14}')
                         AND TRY_CAST(x[13] AS INT) = CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END
                         AND TRY_CAST(x[14] AS INT) = CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END, false) THEN 'cnpj'
                ELSE 'kept' END AS reason
    FROM s
)
SELECT 'ingest' AS stage, member, 'lines' AS reason, lines AS row_count FROM counts
UNION ALL
SELECT 'ingest', member, 'expense_lines', expense_lines FROM counts
UNION ALL
SELECT 'validate', NULL, r.reason, coalesce(c.n, 0)
FROM (VALUES ('name'), ('amount'), ('cnpj'), ('kept')) r(reason)
LEFT JOIN (SELECT reason, count(*) AS n FROM v GROUP BY reason) c USING (reason)
