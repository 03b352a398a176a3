-- uses: warehouse
WITH per AS (
    SELECT coalesce(d.uf, 'NI') AS uf, f.cnpj, sum(f.vl_saldo_final) AS t
    FROM wh_facts f LEFT JOIN wh_dimension d USING (cnpj)
    GROUP BY 1, 2
), g AS (
    SELECT uf, sum(t) AS s, count(*) AS n FROM per GROUP BY uf
)
SELECT uf, CAST(s AS DECIMAL(32, 2)) AS total_uf, n AS qtd_operadoras,
       CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38, 0)) / 100 AS media_por_operadora_na_uf
FROM g
ORDER BY total_uf DESC, uf COLLATE "C"
LIMIT 5
