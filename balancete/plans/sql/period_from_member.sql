-- uses: ledger
SELECT archive, member,
       CASE WHEN period_text <> '' THEN CAST(substr(period_text, 3, 4) AS SMALLINT) END AS ano,
       CASE WHEN period_text <> '' THEN CAST(substr(period_text, 1, 1) AS SMALLINT) END AS trimestre
FROM ll_member_attr
