"""Audits over time: loss ratios, restated quarters, and what a fresh registry changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import parse_amount, registration_key, strip_ws
from balancete.functions.amounts import AMOUNT_TYPE
from balancete.functions.rounding import cents, round_ratio
from balancete.plans.quality import reject_bad_files
from balancete.sources.ledger import LINE_KEY, MEMBER_KEY, distinct_lines, ingestible_lines

QUARTER = ["registro_ans", "ano", "trimestre"]
# Account codes of premiums earned begin with this.
PREMIUM_ACCOUNTS = "31"
ATTRIBUTES = ("registro_ans", "razao_social", "modalidade", "uf", "situacao")


def loss_ratio(lines: DataFrame, totals: DataFrame, premium_accounts: str = PREMIUM_ACCOUNTS) -> DataFrame:
    """Per operator and quarter: expenses, premiums, and expenses as a percentage of premiums.

    Expenses are the ingested totals; premiums come from the same member files, without those dropped whole.
    Lines are summed per member before anything is joined. The ratio is null unless premiums are above zero.
    """
    code = F.coalesce(strip_ws("cd_conta_contabil"), F.lit(""))
    premiums = ingestible_lines(lines).filter(code.startswith(premium_accounts))
    premiums = premiums.select(*LINE_KEY, registration_key("reg_ans").alias("registro_ans"), "ano", "trimestre", parse_amount("vl_saldo_final").alias("amount"))
    by_member = distinct_lines(premiums.filter("registro_ans is not null")).groupBy(*MEMBER_KEY, *QUARTER).agg(F.sum("amount").alias("receitas"))
    kept = reject_bad_files(lines).filter(~F.col("dropped")).select(*MEMBER_KEY)
    income = by_member.join(kept, MEMBER_KEY, "left_semi").groupBy(*QUARTER).agg(F.round(F.sum("receitas"), 2).alias("receitas"))
    costs = totals.groupBy(*QUARTER).agg(F.sum("vl_saldo_final").alias("despesas"))
    both = costs.join(income, QUARTER, "full")
    amount = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(32,2)").alias(c)
    both = both.select(*QUARTER, amount("despesas"), amount("receitas"))
    ratio = round_ratio(cents(F.col("despesas")) * 100, cents(F.col("receitas")), 2, "decimal(38,2)")
    return both.withColumn("sinistralidade", F.when(F.col("receitas") > 0, ratio))


def account_balances(lines: DataFrame) -> DataFrame:
    """Opening and closing balance of each operator's accounts in each quarter, over all member files that ingestion uses.

    All lines count, not only expenses. Missing and unparsable balances count as 0.
    """
    balance = lambda c: F.coalesce(parse_amount(c), F.lit(0)).cast(AMOUNT_TYPE)
    account = strip_ws("cd_conta_contabil").alias("account")
    rows = ingestible_lines(lines).select(*LINE_KEY, registration_key("reg_ans").alias("registro_ans"), "ano", "trimestre", account, balance("vl_saldo_inicial").alias("opening"), balance("vl_saldo_final").alias("closing"))
    sums = lambda df, *keys: df.groupBy(*keys, *QUARTER, "account").agg(F.sum("opening").alias("opening"), F.sum("closing").alias("closing"))
    by_member = sums(distinct_lines(rows.filter("registro_ans is not null and account != ''")), *MEMBER_KEY)
    kept = reject_bad_files(lines).filter(~F.col("dropped")).select(*MEMBER_KEY)
    return sums(by_member.join(kept, MEMBER_KEY, "left_semi"))


def balance_continuity(lines: DataFrame) -> DataFrame:
    """Per operator and quarter: accounts that also had lines in the quarter before, those that don't open with its closing balance, and the gap.

    First quarters aren't compared, as accounts start anew each year.
    """
    year = Window.partitionBy("registro_ans", "account", "ano").orderBy("trimestre")  # one row for each quarter
    quarters = account_balances(lines).withColumn("before", F.lag(F.struct("trimestre", "closing")).over(year))
    compared = quarters.filter((F.col("trimestre") > 1) & (F.col("before.trimestre") == F.col("trimestre") - 1))
    gap = F.abs(F.col("opening") - F.col("before.closing"))
    return compared.groupBy(*QUARTER).agg(F.count("*").alias("contas"), F.count_if(gap > 0).alias("contas_divergentes"), F.sum(gap).cast("decimal(38,6)").alias("diferenca"))


def late_restatements(lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Operators' quarters to which member files added that landed after the first ones, and how much they added."""
    landed = lines.groupBy(*MEMBER_KEY).agg(F.min("landed_at").alias("landed_at"))
    first = F.min("landed_at").over(Window.partitionBy(*QUARTER))  # as many rows as an operator's quarter has files
    rows = totals.join(landed, MEMBER_KEY).withColumn("later", F.col("landed_at") > first)
    total = lambda later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col("vl_saldo_final"))), F.lit(0)).cast("decimal(32,2)")
    found = rows.groupBy(*QUARTER).agg(
        total(False).alias("first_total"),
        total(True).alias("later_total"),
        F.count_if("later").cast("bigint").alias("later_members"),
        F.max(F.when(F.col("later"), F.col("landed_at"))).alias("last_landed_at"),
    )
    return found.filter("later_members > 0")


def operator_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row for each operator added or removed and for each attribute whose value differs."""
    side = lambda df: df.select("cnpj", F.struct(*[F.col(a).cast("string").alias(a) for a in ATTRIBUTES]).alias("row"))
    both = side(stored).withColumnRenamed("row", "old").join(side(fresh).withColumnRenamed("row", "new"), "cnpj", "full")
    change = lambda kind, attribute, old, new: F.struct(F.lit(kind).alias("change"), F.lit(attribute).alias("attribute"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    each = F.array(*[change("changed", a, F.col(f"old.{a}"), F.col(f"new.{a}")) for a in ATTRIBUTES])
    differing = F.filter(each, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    changes = (
        F.when(F.col("old").isNull(), F.array(change("added", "cnpj", F.lit(None), F.col("cnpj"))))
        .when(F.col("new").isNull(), F.array(change("removed", "cnpj", F.col("cnpj"), F.lit(None))))
        .otherwise(differing)
    )
    return both.select("cnpj", F.explode(changes).alias("c")).select("cnpj", "c.*")
