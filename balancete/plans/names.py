"""Operators under nearly equal names.

Names are compared as forms: upper case, without accents, punctuation and short legal endings, single blanks. Both
sides are dealt into cells of a few thousand forms, and each task compares one cell with another. So every pair is
compared, and neither the number of names nor a common word decides how much a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import registration_key
from balancete.plans.name_pairs import near_pairs
from balancete.session import store

_ACCENTED = "ÁÀÂÃÄÅÇÉÈÊËÍÌÎÏÑÓÒÔÕÖÚÙÛÜÝ"
_PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUY"
#: Endings that tell a company's legal form, not its name.
LEGAL_ENDINGS = ("LTDA", "LIMITADA", "SA", "EIRELI", "ME", "EPP")
SIMILARITY = "decimal(5,4)"
#: Forms in a cell, about. Larger cells are sent to fewer tasks and take more memory.
CELL_FORMS = 8192


def name_form(name: Column | str) -> Column:
    """The form under which a name is compared; empty if nothing but a legal ending is left."""
    letters = F.translate(F.upper(name), _ACCENTED, _PLAIN)
    words = F.trim(F.regexp_replace(F.regexp_replace(letters, r"[^\p{L}\p{N}\s\p{Z}]+", ""), r"[\s\p{Z}]+", " "))
    return F.regexp_replace(words, f"(?:(?:^| )(?:{'|'.join(LEGAL_ENDINGS)}))+$", "")


def similar_forms(left: DataFrame, right: DataFrame | None, threshold: float, closest: bool = False) -> DataFrame:
    """(name_a, name_b, similarity) of all pairs from the columns `form` of both sides that reach the threshold, unrounded.

    Without `right`, each pair of two forms of `left` comes once, name_a before name_b. With `closest`, a name_a has
    at least its most similar partners, and few others. `threshold` is above 0. Forms are distinct on each side and
    not empty. Both sides are read several times.
    """
    alone = right is None
    cells_a = -(-left.count() // CELL_FORMS) or 1
    cells_b = cells_a if alone else -(-right.count() // CELL_FORMS) or 1
    cell = lambda n: F.pmod(F.xxhash64("form"), F.lit(n)).cast("int")
    each = lambda begin, n: F.explode(F.sequence(begin, F.lit(n - 1)))
    a = left.select("form", F.lit(True).alias("is_a"), cell(cells_a).alias("a")).withColumn("b", each(F.col("a") if alone else F.lit(0), cells_b))
    b = (left if alone else right).select("form", F.lit(False).alias("is_a"), cell(cells_b).alias("b"))
    b = b.withColumn("a", F.explode(F.sequence(F.lit(0), F.col("b"))) if alone else each(F.lit(0), cells_a))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = pa.Table.from_batches(batches)
        ours, theirs = (met.filter(side)["form"].combine_chunks() for side in (met["is_a"], pc.invert(met["is_a"])))
        same_cell = alone and met["a"][0] == met["b"][0]
        for i, j, similarity in near_pairs(ours, theirs, threshold, closest):
            found = pa.RecordBatch.from_arrays([ours.take(pa.array(i)), theirs.take(pa.array(j)), pa.array(similarity)], names=["name_a", "name_b", "similarity"])
            yield found.filter(pc.less(found["name_a"], found["name_b"])) if same_cell else found

    met = a.unionByName(b).repartition(cells_a * cells_b, "a", "b").groupBy("a", "b")
    pairs = met.applyInArrow(compare, "name_a string, name_b string, similarity double")
    return pairs.select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "similarity") if alone else pairs


def _rounded(similarity: Column) -> Column:
    return F.round(similarity.cast("decimal(20,12)"), 4).cast(SIMILARITY).alias("similarity")


def similar_operator_names(operators: DataFrame, threshold: float) -> DataFrame:
    """Pairs of name forms that reach the threshold, and forms that several CNPJs share, each with its CNPJs in order."""
    forms = operators.select(name_form("razao_social").alias("form"), "cnpj").filter("form != ''")
    forms = store(forms.groupBy("form").agg(F.sort_array(F.collect_set("cnpj")).alias("cnpjs")), "name_forms").frame
    pairs = similar_forms(forms.select("form"), None, threshold)
    same = forms.filter(F.size("cnpjs") > 1).select(F.col("form").alias("name_a"), F.col("form").alias("name_b"), F.lit(1.0).alias("similarity"))
    named = lambda name, cnpjs: forms.select(F.col("form").alias(name), F.col("cnpjs").alias(cnpjs))
    found = pairs.unionByName(same).join(named("name_a", "cnpjs_a"), "name_a").join(named("name_b", "cnpjs_b"), "name_b")
    return found.select("name_a", "name_b", _rounded(F.col("similarity")), "cnpjs_a", "cnpjs_b")


def match_registrations(unmatched: DataFrame, covers: DataFrame, operators: DataFrame, expenses: DataFrame, threshold: float) -> DataFrame:
    """For each registration without a registry row, the operator that most likely files under it, if any name reaches the threshold.

    The names that stand on the registration's cover sheets are compared with those of the registries. Of equally
    similar operators, the one whose mean quarterly expenses are closest goes first, then the smallest CNPJ.
    `unmatched` has (registro_ans, periods, total), `expenses` the facts.
    """
    sheets = covers.select(registration_key("reg_ans").alias("registro_ans"), name_form("nome").alias("name_a"))
    sheets = sheets.filter("name_a != ''").join(unmatched, "registro_ans").select("registro_ans", "name_a", (F.col("total") / F.col("periods")).cast("double").alias("mine")).distinct()
    sheets = store(sheets, "cover_sheets").frame  # the ledger is behind it
    known = operators.select("cnpj", "razao_social", name_form("razao_social").alias("name_b")).filter("name_b != ''")
    pairs = similar_forms(sheets.select(F.col("name_a").alias("form")).distinct(), known.select(F.col("name_b").alias("form")).distinct(), threshold, closest=True)
    means = expenses.groupBy("cnpj").agg((F.sum("vl_saldo_final") / F.count_distinct("ano", "trimestre")).cast("double").alias("theirs"))
    found = sheets.join(pairs, "name_a").join(known, "name_b").join(means, "cnpj", "left")
    ratio = F.when((F.col("mine") > 0) & (F.col("theirs") > 0), F.least("mine", "theirs") / F.greatest("mine", "theirs"))
    found = found.withColumn("amount_ratio", F.round(ratio, 4))
    best = Window.partitionBy("registro_ans").orderBy(F.desc("similarity"), F.desc_nulls_last("amount_ratio"), "cnpj", "name_a")
    first = found.withColumn("place", F.row_number().over(best)).filter("place = 1")
    return first.select("registro_ans", F.col("name_a").alias("nome"), "cnpj", "razao_social", _rounded(F.col("similarity")), "amount_ratio")
