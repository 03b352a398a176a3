-- uses: warehouse
WITH f AS (SELECT *, CAST(ano AS INT) * 10 + trimestre AS periodo FROM wh_facts),
     lo AS (SELECT cnpj, min({'p': periodo, 'r': registro_ans COLLATE "C", 'v': vl_saldo_final}) AS m,
                         max({'p': periodo, 'r': registro_ans COLLATE "C", 'v': vl_saldo_final}) AS x
            FROM f GROUP BY cnpj)
SELECT cnpj, m.p AS first_periodo, m.v AS first_val, x.p AS last_periodo, x.v AS last_val FROM lo
