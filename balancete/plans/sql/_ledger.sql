ll_members AS (
    SELECT archive, member, any_value(header) AS header
    FROM ledger_lines
    GROUP BY archive, member
),
ll_member_attr AS (
    SELECT archive, member, header,
           list_has_all(string_split(header, ';'), ['REG_ANS', 'DESCRICAO', 'VL_SALDO_FINAL']) AS header_ok,
           regexp_extract(regexp_extract(member, '([^/]*)$', 1), '(\d)T(\d{4})', 0) AS period_text
    FROM ll_members
),
ll_members_ok AS (
    SELECT archive, member,
           CAST(substr(period_text, 3, 4) AS SMALLINT) AS ano,
           CAST(substr(period_text, 1, 1) AS SMALLINT) AS trimestre
    FROM ll_member_attr
    WHERE header_ok AND period_text <> ''
),
ll_distinct AS (
    SELECT DISTINCT archive, member, line_no, data, reg_ans, descricao, vl_saldo_final, overflow
    FROM ledger_lines
),
ll_trimmed AS (
    SELECT archive, member, line_no, data, reg_ans, descricao, overflow,
           trim(vl_saldo_final, $WS$) AS amount_text
    FROM ll_distinct
),
ll_amounts AS (
    SELECT *,
           (amount_text IS NULL OR amount_text = ''
            OR amount_text IN ('NA', 'N/A', 'NULL', 'null', 'None', 'nan', 'NaN', 'n/a')) AS amount_missing,
           TRY_CAST(replace(replace(amount_text, '.', ''), ',', '.') AS DECIMAL(26, 6)) AS amount_value
    FROM ll_trimmed
),
ll_lines AS (
    SELECT a.archive, a.member, a.line_no, o.ano, o.trimestre,
           coalesce(regexp_matches(a.descricao, 'EVENTOS|SINISTROS|ASSISTENC', 'i'), false) AS expense,
           a.overflow IS NOT NULL AS surplus,
           nullif(ltrim(trim(a.reg_ans, $WS$), '0'), '') AS registro_ans,
           CASE WHEN NOT a.amount_missing THEN a.amount_value END AS amount,
           (NOT a.amount_missing AND a.amount_value IS NULL) AS bad
    FROM ll_amounts a JOIN ll_members_ok o USING (archive, member)
),
ll_groups AS (
    SELECT archive, member, registro_ans, ano, trimestre,
           sum(CASE WHEN expense THEN amount END) AS total,
           count(*) FILTER (WHERE expense) AS expense_lines,
           count(*) FILTER (WHERE expense AND bad) AS bad_lines,
           count(*) FILTER (WHERE surplus) AS surplus_lines
    FROM ll_lines
    GROUP BY archive, member, registro_ans, ano, trimestre
),
ll_totals AS (
    SELECT archive, member, registro_ans, ano, trimestre,
           CAST(coalesce(round(total, 2), 0) AS DECIMAL(22, 2)) AS vl_saldo_final
    FROM (
        SELECT *, sum(bad_lines + surplus_lines) OVER (PARTITION BY archive, member) AS member_bad
        FROM ll_groups
    )
    WHERE member_bad = 0 AND registro_ans IS NOT NULL AND expense_lines > 0
)
