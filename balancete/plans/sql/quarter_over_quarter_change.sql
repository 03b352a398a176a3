-- uses: warehouse
WITH q AS (
    SELECT cnpj, ano, trimestre, CAST(sum(vl_saldo_final) AS DECIMAL(32, 2)) AS total
    FROM wh_facts GROUP BY cnpj, ano, trimestre
), p AS (
    SELECT *, lag(total) OVER (PARTITION BY cnpj ORDER BY ano, trimestre) AS previous_total FROM q
)
SELECT cnpj, ano, trimestre, total, previous_total,
       CASE WHEN previous_total IS NOT NULL AND previous_total <> 0 THEN
           CAST(sign((total - previous_total) * previous_total)
                * ((2 * abs(CAST((total - previous_total) * 10000 AS HUGEINT)) * 100 + abs(CAST(previous_total * 100 AS HUGEINT)))
                   // (2 * abs(CAST(previous_total * 100 AS HUGEINT)))) AS DECIMAL(38, 0)) / 100 END AS pct_change
FROM p
