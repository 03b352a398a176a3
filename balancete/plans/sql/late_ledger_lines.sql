-- uses: ledger
WITH dated AS (
    SELECT d.archive, d.member, d.line_no, a.ano, a.trimestre,
           coalesce(
               CASE WHEN regexp_full_match(d.data, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(try_strptime(d.data, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(d.data, '\d{2}/\d{2}/\d{4}') THEN TRY_CAST(try_strptime(d.data, '%d/%m/%Y') AS DATE) END
           ) AS dt
    FROM ll_distinct d
    JOIN (SELECT archive, member, CAST(substr(period_text, 3, 4) AS SMALLINT) AS ano,
                 CAST(substr(period_text, 1, 1) AS SMALLINT) AS trimestre
          FROM ll_member_attr WHERE period_text <> '') a USING (archive, member)
)
SELECT archive, member,
       count(*) FILTER (WHERE dt IS NULL OR year(dt) <> ano OR quarter(dt) <> trimestre) AS late_lines,
       count(*) AS total_lines
FROM dated
GROUP BY archive, member
HAVING count(*) FILTER (WHERE dt IS NULL OR year(dt) <> ano OR quarter(dt) <> trimestre) > 0
