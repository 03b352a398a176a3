"""The hierarchy of ledger accounts: an account's code begins with those of the accounts above it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import parse_amount, registration_key, strip_ws
from balancete.plans.audits import QUARTER, account_balances
from balancete.plans.quality import reject_bad_files
from balancete.session import store
from balancete.sources.ledger import LINE_KEY, MEMBER_KEY, distinct_lines, ingestible_lines, is_expense

MONEY = "decimal(32,2)"


def accounts_above(accounts: DataFrame) -> DataFrame:
    """(operator, quarter, `account`, `above`) for each other account of the operator's quarter with which its code begins.

    Only beginnings as long as some code of that quarter are looked up, so a long code costs no more than a short one.
    `accounts` has one row for each account and is read three times.
    """
    lengths = accounts.groupBy(*QUARTER).agg(F.collect_set(F.length("account")).alias("lengths"))
    shorter = F.filter("lengths", lambda n: n < F.length("account"))
    beginnings = accounts.select(*QUARTER, "account").join(lengths, QUARTER).withColumn("n", F.explode(shorter))
    beginnings = beginnings.select(*QUARTER, "account", F.expr("substring(account, 1, n)").alias("above"))
    return beginnings.join(accounts.select(*QUARTER, F.col("account").alias("above")), [*QUARTER, "above"])


def account_hierarchy_audit(lines: DataFrame) -> DataFrame:
    """Accounts whose closing balance differs from the sum of the accounts directly below them."""
    balances = store(account_balances(lines), "balances").frame
    parent = F.max(F.struct(F.length("above").alias("n"), "above")).alias("parent")
    parents = accounts_above(balances).groupBy(*QUARTER, "account").agg(parent).select(*QUARTER, "account", F.col("parent.above").alias("conta"))
    below = balances.join(parents, [*QUARTER, "account"]).groupBy(*QUARTER, "conta").agg(F.count("*").alias("filhas"), F.sum("closing").alias("soma"))
    both = below.join(balances.select(*QUARTER, F.col("account").alias("conta"), "closing"), [*QUARTER, "conta"])
    amount = lambda c, name: c.cast("decimal(38,6)").alias(name)
    found = both.select(*QUARTER, "conta", amount(F.col("closing"), "saldo"), "filhas", amount(F.col("soma"), "soma_filhas"), amount(F.col("closing") - F.col("soma"), "diferenca"))
    return found.filter("diferenca != 0")


def net_expenses(lines: DataFrame) -> DataFrame:
    """Each operator's quarterly expenses, over all lines and without those of accounts that have accounts below them."""
    account = F.coalesce(strip_ws("cd_conta_contabil"), F.lit("")).alias("account")
    rows = ingestible_lines(lines).filter(is_expense()).select(*LINE_KEY, registration_key("reg_ans").alias("registro_ans"), "ano", "trimestre", account, parse_amount("vl_saldo_final").alias("amount"))
    by_member = distinct_lines(rows.filter("registro_ans is not null")).groupBy(*MEMBER_KEY, *QUARTER, "account").agg(F.sum("amount").alias("amount"))
    kept = reject_bad_files(lines).filter(~F.col("dropped")).select(*MEMBER_KEY)
    sums = store(by_member.join(kept, MEMBER_KEY, "left_semi").groupBy(*QUARTER, "account").agg(F.sum("amount").alias("amount")), "account-expenses").frame
    summaries = accounts_above(sums.filter("account != ''")).select(*QUARTER, F.col("above").alias("account")).distinct().withColumn("summary", F.lit(True))
    marked = sums.join(summaries, [*QUARTER, "account"], "left")
    total = lambda amount: F.coalesce(F.round(F.sum(amount), 2), F.lit(0)).cast(MONEY)
    return marked.groupBy(*QUARTER).agg(total(F.col("amount")).alias("despesas_brutas"), total(F.when(F.col("summary").isNull(), F.col("amount"))).alias("despesas_liquidas"))


def reporting_gaps(totals: DataFrame) -> DataFrame:
    """Runs of quarters without any expense row between an operator's first quarter and the latest that any operator reported."""
    number = (F.col("ano").cast("int") * 4 + F.col("trimestre") - 1).alias("quarter")  # quarters run on across years
    reported = store(totals.filter("trimestre between 1 and 4").select("registro_ans", number).distinct(), "quarters").frame
    latest = reported.agg(F.max("quarter")).first()[0] or 0
    following = F.lead("quarter").over(Window.partitionBy("registro_ans").orderBy("quarter"))  # one row for each quarter
    runs = reported.select("registro_ans", (F.col("quarter") + 1).alias("begin"), F.coalesce(following - 1, F.lit(latest)).alias("end")).filter("begin <= end")
    part = lambda c, name: [F.floor(F.col(c) / 4).cast("smallint").alias(f"{name}_ano"), (F.col(c) % 4 + 1).cast("smallint").alias(f"{name}_trimestre")]
    return runs.select("registro_ans", *part("begin", "from"), *part("end", "to"), (F.col("end") - F.col("begin") + 1).cast("bigint").alias("quarters"), (F.col("end") == latest).alias("still_open"))
