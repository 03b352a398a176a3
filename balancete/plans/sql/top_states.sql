-- uses: warehouse
SELECT coalesce(d.uf, 'NI') AS uf, CAST(sum(f.vl_saldo_final) AS DECIMAL(32, 2)) AS total_despesas
FROM wh_facts f LEFT JOIN wh_dimension d USING (cnpj)
GROUP BY 1
ORDER BY total_despesas DESC, uf COLLATE "C"
LIMIT 5
