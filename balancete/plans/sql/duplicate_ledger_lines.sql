SELECT archive, member, line_no, count(*) AS copies
FROM ledger_lines
GROUP BY archive, member, line_no
HAVING count(*) > 1
