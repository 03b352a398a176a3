"""Column functions checked on small rows made up for the test, odd values included."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from balancete.functions import (
    amount_is_bad,
    digits_only,
    is_valid_cnpj,
    member_period,
    normalize_state,
    parse_amount,
    percent_change,
    registration_key,
    repair_encoding,
    split_quoted,
    round_ratio,
    strip_ws,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_amount_brazilian_format(spark):
    vals = ["-1.234.567,89", "", None, "abc", " 1.000,50 ", "N/A", "nan", "NULL", "1234.56", "0,00", "\t12,5 "]
    df = one_col(spark, vals).select("v", parse_amount("v").alias("a"), amount_is_bad("v").alias("b"))
    got = {r["v"]: (r["a"], r["b"]) for r in df.collect()}
    assert got["-1.234.567,89"] == (Decimal("-1234567.89"), False)
    assert got[""] == (None, False)
    assert got["abc"] == (None, True)
    assert got[" 1.000,50 "][0] == Decimal("1000.5")
    assert got["N/A"] == (None, False) and got["nan"] == (None, False) and got["NULL"] == (None, False)
    assert got["1234.56"][0] == Decimal("123456")
    assert got["\t12,5 "][0] == Decimal("12.5")
    assert df.filter(F.col("v").isNull()).first()["b"] is False


def _cnpj_ok(s):
    d = "".join(c for c in (s or "") if c.isdigit())
    if len(d) != 14 or len(set(d)) == 1:
        return False
    def dv(digits, weights):
        r = sum(int(x) * w for x, w in zip(digits, weights)) % 11
        return 0 if r < 2 else 11 - r
    w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    return int(d[12]) == dv(d[:12], w1) and int(d[13]) == dv(d[:13], [6] + w1)


def test_cnpj_check_digits_against_brute_force(spark):
    rnd = random.Random(7)
    vals = ["11.222.333/0001-81", "00000014000105", "00000000000000", "1122233300018", None, "11222333000180", "abc"]
    vals += ["".join(rnd.choice("0123456789") for _ in range(14)) for _ in range(300)]
    got = {r["v"]: r["ok"] for r in one_col(spark, vals).select("v", is_valid_cnpj("v").alias("ok")).collect()}
    for v in vals:
        assert got[v] == _cnpj_ok(v), v
    assert got["11.222.333/0001-81"] and got["00000014000105"] and not got["00000000000000"]


def test_normalize_state(spark):
    got = dict(one_col(spark, [" sp ", "S.P.", "S", "São Paulo", None, "", "rj"]).select("v", normalize_state("v")).collect())
    assert got == {" sp ": "SP", "S.P.": "SP", "S": None, "São Paulo": "SO", None: None, "": None, "rj": "RJ"}


def test_repair_encoding(spark):
    broken = "SAÚDE".encode("utf-8").decode("latin-1")  # made-up mis-decoded name
    got = dict(one_col(spark, [broken, "SAÚDE", "a€", "PLAIN", None]).select("v", repair_encoding("v")).collect())
    assert got == {broken: "SAÚDE", "SAÚDE": "SAÚDE", "a€": "a€", "PLAIN": "PLAIN", None: None}
    twice = one_col(spark, [broken]).select(repair_encoding(repair_encoding("v"))).first()[0]
    assert twice == "SAÚDE"


def test_text_keys(spark):
    df = one_col(spark, [" 000123 ", "0", None, "  45\t", "12.345/67"])
    got = df.select("v", registration_key("v").alias("k"), digits_only("v").alias("d"), strip_ws("v").alias("s")).collect()
    by = {r["v"]: r for r in got}
    assert by[" 000123 "]["k"] == "123" and by["0"]["k"] is None and by["  45\t"]["k"] == "45"
    assert by["12.345/67"]["d"] == "1234567" and by["  45\t"]["s"] == "45"


def test_member_period(spark):
    vals = ["1T2025.csv", "x_4T2024.txt", "1t2025.csv", "5T2025.csv", "dados/2T2025_b.TXT", "leia-me.txt", "2T2020/x.csv"]
    df = one_col(spark, vals)
    ano, tri = member_period("v")
    got = {r[0]: (r[1], r[2]) for r in df.select("v", ano, tri).collect()}
    assert got["1T2025.csv"] == (2025, 1) and got["x_4T2024.txt"] == (2024, 4)
    assert got["1t2025.csv"] == (None, None) and got["5T2025.csv"] == (2025, 5)
    assert got["dados/2T2025_b.TXT"] == (2025, 2) and got["leia-me.txt"] == (None, None)
    assert got["2T2020/x.csv"] == (None, None)


def _half_away(num: int, den: int, scale: int) -> Decimal:
    q = Decimal(num) / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rnd = random.Random(3)
    pairs = [(1, 2), (-1, 2), (5, 200), (-5, 200), (1, 3), (2, 3), (10**17 + 5, 10), (7, -2)]
    pairs += [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**4)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), 2, "decimal(38,2)").alias("r")).collect()
    for r in got:
        assert r["r"] == _half_away(r["n"], r["d"], 2), (r["n"], r["d"])


def test_percent_change(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), Decimal("150.00")), (Decimal("0.00"), Decimal("5.00")), (Decimal("-50.00"), Decimal("50.00")),
         (Decimal("3.00"), Decimal("4.00")), (None, Decimal("1.00"))],
        "a decimal(22,2), b decimal(22,2)",
    )
    got = [r[0] for r in df.select(percent_change(F.col("b"), F.col("a"))).collect()]
    assert got == [Decimal("50.00"), None, Decimal("-200.00"), Decimal("33.33"), None]


def test_split_quoted_equals_the_csv_module(spark):
    import csv

    lines = ['a;b;c', '', ';', ';;x', 'x;', '"a;b";c', '"a""b";"";c', '1;CLINICA 5" LTDA;;"SP";x', 'a"b;"c";d"e"', '"never;ends', '"ab"cd;e', '""""', 'é;"ç;ã"', ";".join(map(str, range(150)))]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_quoted("line").alias("f")).collect()
    for r in rows:
        assert r.f == (next(csv.reader([r.line], delimiter=";"), None) or [""]), r.line


def test_split_quoted_takes_long_fields(spark):
    from pyspark.sql import functions as F

    line = F.concat(F.lit('a;"'), F.repeat(F.lit('x;""'), 300_000), F.lit('";'), F.repeat(F.lit("y"), 300_000))
    assert spark.range(1).select(F.transform(split_quoted(line), F.length).alias("n")).first().n == [1, 900_000, 300_000]
