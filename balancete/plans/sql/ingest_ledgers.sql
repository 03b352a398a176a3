-- uses: ledger
SELECT archive, member, registro_ans, ano, trimestre, vl_saldo_final FROM ll_totals
