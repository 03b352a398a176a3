rg_lines AS (
    SELECT file_name, line_no, line,
           CASE file_name WHEN 'operadoras_ativas.csv' THEN 'ATIVA'
                          WHEN 'operadoras_canceladas.csv' THEN 'CANCELADA' END AS situacao
    FROM registry_lines
    WHERE trim(line, $WS$) <> ''
),
rg_split AS (
    SELECT file_name, line_no, situacao,
           list_transform(
               regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
               lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                         THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS fl
    FROM rg_lines
),
rg_fields AS (
    SELECT file_name, line_no, situacao,
           fl[1] AS raw_registro, fl[2] AS raw_cnpj, fl[3] AS raw_name, fl[5] AS raw_modalidade, fl[11] AS raw_uf
    FROM rg_split
    WHERE NOT (coalesce(upper(trim(fl[1], $WS$)) LIKE 'REGISTRO%', false)
               OR coalesce(upper(trim(fl[2], $WS$)) LIKE 'CNPJ%', false))
),
-- names are compared without re-decoding mis-read UTF-8: only blankness and tie-breaks use them here
rg_registry AS (
    SELECT file_name, line_no, situacao,
           nullif(trim(raw_registro, $WS$), '') AS registro_ans,
           nullif(regexp_replace(raw_cnpj, '[^0-9]', '', 'g'), '') AS cnpj,
           nullif(trim(raw_name, $WS$), '') AS razao_social,
           nullif(trim(raw_modalidade, $WS$), '') AS modalidade,
           CASE WHEN length(regexp_replace(coalesce(raw_uf, ''), '[^A-Za-z]', '', 'g')) >= 2
                THEN upper(substr(regexp_replace(raw_uf, '[^A-Za-z]', '', 'g'), 1, 2)) END AS uf,
           raw_uf
    FROM rg_fields
    WHERE nullif(regexp_replace(raw_cnpj, '[^0-9]', '', 'g'), '') IS NOT NULL
),
rg_by_registration AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT nullif(ltrim(registro_ans, '0'), '') AS reg_key, registro_ans, cnpj, razao_social, modalidade, uf, situacao,
               row_number() OVER (
                   PARTITION BY nullif(ltrim(registro_ans, '0'), '')
                   ORDER BY CASE situacao WHEN 'ATIVA' THEN 0 WHEN 'CANCELADA' THEN 1 ELSE 2 END,
                            registro_ans COLLATE "C" NULLS LAST, cnpj COLLATE "C" NULLS LAST,
                            razao_social COLLATE "C" NULLS LAST, uf COLLATE "C" NULLS LAST,
                            modalidade COLLATE "C" NULLS LAST) AS rn
        FROM rg_registry
        WHERE registro_ans IS NOT NULL AND nullif(ltrim(registro_ans, '0'), '') IS NOT NULL
    ) WHERE rn = 1
),
rg_prefer_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT registro_ans, cnpj, razao_social, modalidade, uf, situacao,
               row_number() OVER (
                   PARTITION BY cnpj
                   ORDER BY (uf IS NULL),
                            CASE situacao WHEN 'ATIVA' THEN 0 WHEN 'CANCELADA' THEN 1 ELSE 2 END,
                            registro_ans COLLATE "C" NULLS LAST, razao_social COLLATE "C" NULLS LAST,
                            uf COLLATE "C" NULLS LAST, modalidade COLLATE "C" NULLS LAST) AS rn
        FROM rg_registry
    ) WHERE rn = 1
),
rg_prefer_active AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT registro_ans, cnpj, razao_social, modalidade, uf, situacao,
               row_number() OVER (
                   PARTITION BY cnpj
                   ORDER BY CASE situacao WHEN 'ATIVA' THEN 0 WHEN 'CANCELADA' THEN 1 ELSE 2 END,
                            registro_ans COLLATE "C" NULLS LAST, razao_social COLLATE "C" NULLS LAST,
                            uf COLLATE "C" NULLS LAST, modalidade COLLATE "C" NULLS LAST) AS rn
        FROM rg_registry
        WHERE razao_social IS NOT NULL AND regexp_full_match(cnpj, '[0-9]{14}')
    ) WHERE rn = 1
)
