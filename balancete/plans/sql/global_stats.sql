-- uses: warehouse
SELECT CAST(coalesce(sum(vl_saldo_final), 0) AS DECIMAL(32, 2)) AS total_despesas,
       CAST(coalesce(
           CASE WHEN count(*) > 0 THEN
               sign(sum(vl_saldo_final)) * ((2 * abs(CAST(sum(vl_saldo_final) * 100 AS HUGEINT)) * 10000 + count(*))
                                            // (2 * count(*))) / 1000000.0 END, 0) AS DECIMAL(26, 6)) AS media_despesas
FROM wh_facts
