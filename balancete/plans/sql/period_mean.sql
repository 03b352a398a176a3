-- uses: warehouse
SELECT ano, trimestre,
       CAST(sign(sum(vl_saldo_final)) * ((2 * abs(CAST(sum(vl_saldo_final) * 100 AS HUGEINT)) * 10000 + count(*))
                                         // (2 * count(*))) AS DECIMAL(38, 0)) / 1000000 AS media_geral
FROM wh_facts
GROUP BY ano, trimestre
