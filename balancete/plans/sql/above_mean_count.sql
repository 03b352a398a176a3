-- uses: warehouse
WITH periods AS (
    SELECT DISTINCT ano, trimestre FROM wh_facts ORDER BY ano DESC, trimestre DESC LIMIT 3
), f AS (
    SELECT f.* FROM wh_facts f JOIN periods USING (ano, trimestre)
), m AS (
    SELECT ano, trimestre, sum(vl_saldo_final) AS s, count(*) AS n FROM f GROUP BY ano, trimestre
), flags AS (
    SELECT f.cnpj, CASE WHEN f.vl_saldo_final * m.n > m.s THEN 1 ELSE 0 END AS acima FROM f JOIN m USING (ano, trimestre)
)
SELECT count(*) AS operadoras_acima_media
FROM (SELECT cnpj FROM flags GROUP BY cnpj HAVING sum(acima) >= 2)
