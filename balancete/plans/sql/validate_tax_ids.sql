-- uses: registry
WITH d AS (SELECT file_name, line_no, cnpj, regexp_replace(cnpj, '[^0-9]', '', 'g') AS x FROM rg_registry),
     s AS (
        SELECT *,
               list_sum(list_transform(range(1, 13), lambda i: CAST(x[i] AS INT) * [5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11 AS r1,
               list_sum(list_transform(range(1, 14), lambda i: CAST(x[i] AS INT) * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11 AS r2
        FROM d WHERE regexp_full_match(x, '[0-9]{14}')
     )
SELECT d.file_name, d.line_no, d.cnpj,
       coalesce(s.x IS NOT NULL
                AND NOT regexp_full_match(s.x, '0{14}|1{14}|2{14}|3{14}|4{14}|5{14}|6{14}|7{14}|8{14}|9{14}')
                AND CAST(s.x[13] AS INT) = CASE WHEN s.r1 < 2 THEN 0 ELSE 11 - s.r1 END
                AND CAST(s.x[14] AS INT) = CASE WHEN s.r2 < 2 THEN 0 ELSE 11 - s.r2 END, false) AS valid
FROM d LEFT JOIN s USING (file_name, line_no)
