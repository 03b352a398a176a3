-- uses: ledger
SELECT archive, member, header_ok,
       list_filter(['REG_ANS', 'DESCRICAO', 'VL_SALDO_FINAL'], lambda c: NOT list_contains(string_split(header, ';'), c)) AS missing
FROM ll_member_attr
