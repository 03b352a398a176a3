-- uses: ledger
SELECT archive, member, line_no,
       CASE WHEN NOT amount_missing THEN amount_value END AS amount,
       (NOT amount_missing AND amount_value IS NULL) AS bad
FROM ll_amounts
