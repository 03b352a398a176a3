wh_consolidated AS (
    SELECT t.archive, t.member, t.registro_ans, t.ano, t.trimestre, t.vl_saldo_final, r.cnpj, r.razao_social
    FROM ll_totals t LEFT JOIN rg_by_registration r ON t.registro_ans = r.reg_key
),
wh_facts AS (
    SELECT trim(registro_ans, $WS$) AS registro_ans,
           regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj,
           trim(razao_social, $WS$) AS razao_social,
           ano, trimestre, vl_saldo_final
    FROM wh_consolidated
    WHERE coalesce(trim(registro_ans, $WS$), '') <> ''
      AND coalesce(trim(razao_social, $WS$), '') <> ''
      AND coalesce(regexp_full_match(regexp_replace(cnpj, '[^0-9]', '', 'g'), '[0-9]{14}'), false)
      AND vl_saldo_final IS NOT NULL
      AND trimestre BETWEEN 1 AND 4
),
wh_dimension AS (
    SELECT cnpj, registro_ans, razao_social, modalidade, uf, situacao FROM rg_prefer_active
    UNION ALL
    SELECT cnpj, m.registro_ans, m.razao_social, NULL, NULL, 'DESCONHECIDA'
    FROM (
        SELECT cnpj, min({'registro_ans': registro_ans, 'razao_social': razao_social}) AS m
        FROM wh_facts
        WHERE cnpj NOT IN (SELECT cnpj FROM rg_prefer_active)
        GROUP BY cnpj
    )
)
