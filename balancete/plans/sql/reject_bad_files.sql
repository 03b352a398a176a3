-- uses: ledger
SELECT o.archive, o.member,
       count(*) FILTER (WHERE l.expense AND l.bad) AS bad_amount_lines,
       count(*) FILTER (WHERE l.surplus) AS surplus_lines,
       (count(*) FILTER (WHERE l.expense AND l.bad) > 0 OR count(*) FILTER (WHERE l.surplus) > 0) AS dropped
FROM ll_members_ok o LEFT JOIN ll_lines l USING (archive, member)
GROUP BY o.archive, o.member
