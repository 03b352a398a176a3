"""Runnable jobs: each takes a SparkSession and a data folder of Parquet tables.

A data folder holds `ledger_lines`, `registry_lines`, `operator_snapshot`,
`lookup_requests`, `ledger_archives`, `listing_pages` and `fetch_log` as
`<name>.parquet`. Each job returns a DataFrame. Jobs that keep tables or progress
take the folder for these as `state`; by default it lies in the shared checkpoint
folder, the same one for each run over a data folder, so a later run goes on from
where the last one ended. Streams begin anew when a file of their table was replaced.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession


from balancete.operators.search import count_operators as _count
from balancete.operators.search import page_operators as _page
from balancete.operators.search import search_operators as _search
from balancete.plans import accounts, audits, landed, lookups, names, outputs, partials, quality, refresh, reports, requests
from balancete.plans import warehouse as wh
from balancete.plans.warehouse import ExpenseModel
from balancete.session import list_dirs, new_run_dir, read_table, state_dir
from balancete.sources import archives as _archives
from balancete.sources import landed_ledgers as _landed_ledgers
from balancete.sources import listing as _listing
from balancete.sources import registry_files as _registry_files


def _model(spark: SparkSession, data_dir: str) -> ExpenseModel:
    return ExpenseModel.from_dir(spark, data_dir)


# --- ingestion and registry -------------------------------------------------


def ingest_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense totals per member and registration, written with line counts to a new run folder."""
    return outputs.expense_totals(_model(spark, data_dir), new_run_dir(spark, "ingest"))


def parse_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).registry


def dedup_by_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).by_registration


def dedup_prefer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).by_cnpj_state


def dedup_prefer_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).registry_operators


def consolidate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals with CNPJ and legal name, written as CSV with a compressed copy to a new run folder."""
    return outputs.consolidated_expenses(_model(spark, data_dir), new_run_dir(spark, "consolidation"))


def enrich_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).enriched


def validate_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the valid expenses, written with the counts of rejected rows to a new run folder."""
    return outputs.expense_summary(_model(spark, data_dir), new_run_dir(spark, "summary"))


def load_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.summary_table(_model(spark, data_dir), new_run_dir(spark, "summary_table"))


def build_expense_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts by year and quarter, written with the rejected rows to a new run folder."""
    return outputs.expense_facts(_model(spark, data_dir), new_run_dir(spark, "facts"))


def build_operator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.operator_dimension(_model(spark, data_dir), new_run_dir(spark, "dimension"))


def infer_missing_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return wh.infer_missing_operators(m.facts, m.registry_operators)


def upsert_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return outputs.merged_operators(read_table(spark, data_dir, "operator_snapshot"), _model(spark, data_dir), new_run_dir(spark, "operators"))


# --- reports ----------------------------------------------------------------


def first_last_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_last_period(_model(spark, data_dir).facts)


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_growth(_model(spark, data_dir).facts)


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.state_distribution(m.facts, m.dimension)


def period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_mean(_model(spark, data_dir).facts)


def flag_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_above_mean(_model(spark, data_dir).facts)


def above_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.above_mean_count(_model(spark, data_dir).facts)


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.global_stats(_model(spark, data_dir).facts)


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.top_operators(m.facts, m.dimension)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.top_states(m.facts, m.dimension)


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.statistics_report(m.facts, m.dimension)


def quarter_over_quarter_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarter_over_quarter_change(_model(spark, data_dir).facts)


def expense_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.expense_by_modality(m.facts, m.dimension)


# --- catalogue lookups (parameters default to a whole-catalogue search) ----


def search_operators(spark: SparkSession, data_dir: str, term: str | None = None, status: str | None = None) -> DataFrame:
    return _search(_model(spark, data_dir).dimension, term, status)


def count_operators(spark: SparkSession, data_dir: str, term: str | None = None, status: str | None = None) -> DataFrame:
    return _count(_model(spark, data_dir).dimension, term, status)


def page_operators(
    spark: SparkSession, data_dir: str, term: str | None = None, status: str | None = None, page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    return _page(_model(spark, data_dir).dimension, term, status, page, page_size)


def _most_requested_cnpj(spark: SparkSession, data_dir: str) -> str | None:
    top = requests.most_requested_operators(read_table(spark, data_dir, "lookup_requests"), 1).first()
    return top["cnpj"] if top else None


def operator_detail(spark: SparkSession, data_dir: str, cnpj: str | None = None) -> DataFrame:
    """Detail of one CNPJ; by default the one requested most often in the request log."""
    c = cnpj if cnpj is not None else _most_requested_cnpj(spark, data_dir)
    return lookups.operator_detail(_model(spark, data_dir).dimension, c)


def operator_history(spark: SparkSession, data_dir: str, cnpj: str | None = None) -> DataFrame:
    """History of one CNPJ; by default the one requested most often in the request log."""
    c = cnpj if cnpj is not None else _most_requested_cnpj(spark, data_dir)
    return lookups.operator_history(_model(spark, data_dir).facts, c)


def answer_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return requests.answer_list_requests(m.dimension, read_table(spark, data_dir, "lookup_requests"))


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.invalid_requests(read_table(spark, data_dir, "lookup_requests"))


def answer_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return requests.answer_detail_requests(m.dimension, read_table(spark, data_dir, "lookup_requests"))


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return requests.answer_history_requests(m.facts, read_table(spark, data_dir, "lookup_requests"))


def most_requested_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.most_requested_operators(read_table(spark, data_dir, "lookup_requests"))


# --- data quality -------------------------------------------------------------


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.require_columns(_ledger(spark, data_dir))


def period_from_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.period_from_member(_ledger(spark, data_dir))


def reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reject_bad_files(_ledger(spark, data_dir))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_amounts(_ledger(spark, data_dir))


def duplicate_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ledger_lines(_ledger(spark, data_dir))


def late_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_ledger_lines(_ledger(spark, data_dir))


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.rejection_counts(m.ledger_lines, m.consolidated)


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_tax_ids(_model(spark, data_dir).registry)


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_state_report(read_table(spark, data_dir, "registry_lines"))


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repair_encoding_report(read_table(spark, data_dir, "registry_lines"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.check_constraints(m.dimension, m.facts, m.summary_table)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.orphan_facts(m.facts, m.dimension)


def unmatched_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_registrations(_model(spark, data_dir).consolidated)


def registry_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.registry_state_conflicts(m.by_cnpj_state, m.registry_operators)


# --- listings, archives and fetch log ----------------------------------------


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listing.extract_listing_links(read_table(spark, data_dir, "listing_pages"))


def filter_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listing.filter_listing(read_table(spark, data_dir, "listing_pages"))


def latest_archives(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return _listing.latest_archives(read_table(spark, data_dir, "listing_pages"), n)


def latest_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listing.latest_registry_files(read_table(spark, data_dir, "listing_pages"))


def refresh_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listing.refresh_new_files(read_table(spark, data_dir, "listing_pages"), read_table(spark, data_dir, "fetch_log"))


def scan_ledger_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archives.scan_ledger_archives(read_table(spark, data_dir, "ledger_archives"))


def scan_ledger_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landed_ledgers.scan_ledger_workbooks(read_table(spark, data_dir, "landed_files"))


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense totals of the landed ledger files; totals and a report of all files are written to a new run folder."""
    return landed.ingest_landed_files(read_table(spark, data_dir, "landed_files"), new_run_dir(spark, "landed_ledgers"))


def scan_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry_files.scan_registry_files(read_table(spark, data_dir, "landed_files"))


def read_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One registry of all landed files; the log names files that have no CNPJ column."""
    lines = scan_registry_files(spark, data_dir)
    skipped = _registry_files.files_without_cnpj(lines)
    if examples := [r["path"] for r in skipped.orderBy("path").limit(20).collect()]:
        logging.getLogger(__name__).warning("%d registry files without a CNPJ column, among them %s", skipped.count(), examples)
    return _registry_files.read_registry_files(lines)


# --- audits over time ---------------------------------------------------------


def loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return audits.loss_ratio(m.ledger_lines, m.totals)


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.balance_continuity(_ledger(spark, data_dir))


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return audits.late_restatements(m.ledger_lines, m.totals)


def operator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.operator_changes(read_table(spark, data_dir, "operator_snapshot"), _model(spark, data_dir).registry_operators)


def account_hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_hierarchy_audit(_ledger(spark, data_dir))


def net_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.net_expenses(_ledger(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.reporting_gaps(_model(spark, data_dir).totals)


def similar_operator_names(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    return names.similar_operator_names(_model(spark, data_dir).registry_operators, threshold)


def operator_name_matching(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Registry operators whose names resemble those on the cover sheets of registrations that no registry has."""
    m = _model(spark, data_dir)
    unmatched = quality.unmatched_registrations(m.consolidated)
    return names.match_registrations(unmatched, read_table(spark, data_dir, "statement_covers"), m.registry_operators, m.facts, threshold)


# --- warehouse loads, exports and streaming (write under the shared folder) --


def load_warehouse(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Replace the warehouse tables in `state`, by default one lasting folder for each data folder."""
    from balancete.plans.load import load_warehouse as _load

    return _load(spark, _model(spark, data_dir), state or state_dir(spark, "warehouse", data_dir))


def load_landed_warehouse(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Build the warehouse in `state` from the table `landed_files`; return the facts with the files they come from."""
    files = read_table(spark, data_dir, "landed_files")
    return landed.load_landed_warehouse(files, state or state_dir(spark, "landed_warehouse", data_dir), new_run_dir(spark, "landed_warehouse"))


def refresh_latest_quarters(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Summary of the latest listed archives' expenses, written with the consolidated rows to a new run folder."""
    tables = [read_table(spark, data_dir, t) for t in ("listing_pages", "ledger_lines", "registry_lines")]
    return refresh.refresh_latest_quarters(*tables, new_run_dir(spark, "latest_quarters"), n)


def refresh_changed_quarters(spark: SparkSession, data_dir: str, landed_before: str = refresh.LANDED_BEFORE) -> DataFrame:
    """Facts of earlier files brought up to date, in a new run folder; one row for each quarter."""
    m = _model(spark, data_dir)
    return refresh.refresh_changed_quarters(m.ledger_lines, m.registry_lines, new_run_dir(spark, "changed_quarters"), landed_before)


def refresh_expense_summary(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The expense summary merged from partial aggregates, of which only those of changed quarters are made anew."""
    return partials.refresh_summary(spark, _model(spark, data_dir), state or state_dir(spark, "quarter_partials", data_dir))


def refresh_period_means(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Mean fact amount of each quarter, merged from partial aggregates like the expense summary."""
    return partials.refresh_period_means(spark, _model(spark, data_dir), state or state_dir(spark, "quarter_partials", data_dir))


def export_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans.load import export_outputs as _export

    return _export(spark, _model(spark, data_dir), new_run_dir(spark, "exports"))


def _stream(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files, whether it is a single file or a folder of them."""
    name = f"{table}.parquet"
    return (f"{data_dir.rstrip('/')}/{name}", "*.parquet") if name in list_dirs(spark, data_dir) else (data_dir, name)


def stream_ledger_totals(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    from balancete.streaming.ledger_totals import run_ledger_totals

    folder, pattern = _stream(spark, data_dir, "ledger_lines")
    return run_ledger_totals(spark, folder, state or state_dir(spark, "ledger_member_stream", data_dir, "ledger_lines"), pattern=pattern)


def stream_registry_upsert(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    from balancete.streaming.registry_upsert import run_registry_upsert

    folder, pattern = _stream(spark, data_dir, "registry_lines")
    return run_registry_upsert(
        spark, folder, read_table(spark, data_dir, "operator_snapshot"), state or state_dir(spark, "registry_stream", data_dir, "registry_lines"),
        pattern=pattern,
    )


def request_rate_by_hour(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    from balancete.streaming.request_rate import run_request_rate

    folder, pattern = _stream(spark, data_dir, "lookup_requests")
    return run_request_rate(spark, folder, state or state_dir(spark, "request_stream", data_dir, "lookup_requests"), pattern=pattern)


def incremental_archive_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    from balancete.streaming.archive_ingest import ingest_new_archives

    return ingest_new_archives(spark, read_table(spark, data_dir, "ledger_archives"), state or state_dir(spark, "archive_ingest", data_dir))


# --- sketches, clusters, anomalies, forecasts ---------------------------------


def approx_operators_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import analytics

    return analytics.approx_operators_per_quarter(_model(spark, data_dir).totals)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import analytics

    return analytics.approx_amount_quantiles(_model(spark, data_dir).facts)


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import analytics

    return analytics.top_search_terms(read_table(spark, data_dir, "lookup_requests"))


def operator_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import analytics

    return analytics.operator_identity_clusters(_model(spark, data_dir).registry)


def expense_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import analytics

    m = _model(spark, data_dir)
    return analytics.expense_anomaly_flags(m.facts, m.dimension)


def next_quarter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import analytics

    return analytics.next_quarter_forecast(_model(spark, data_dir).facts)


def full_refresh(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Every stage in one job: listings to the fetch manifest, registries and ledgers to the three tables.

    Returns one row per produced table or manifest (step, name, row_count).
    The stored dimension snapshot is merged with the fresh registry and
    written beside the warehouse.
    """
    from pyspark.sql import functions as F

    from balancete.plans.load import load_warehouse as _load
    from balancete.sources.sinks import VersionedTable

    root = state or state_dir(spark, "full_refresh", data_dir)
    pages = read_table(spark, data_dir, "listing_pages")
    manifest = {
        "archives_to_fetch": _listing.refresh_new_files(pages, read_table(spark, data_dir, "fetch_log")),
        "latest_archives": _listing.latest_archives(pages),
        "latest_registry_files": _listing.latest_registry_files(pages),
    }
    rows = [("manifest", n, df.count()) for n, df in manifest.items()]
    m = _model(spark, data_dir)
    merged = wh.upsert_operators(read_table(spark, data_dir, "operator_snapshot"), m.registry_operators)
    t = VersionedTable(spark, f"{root}/operadoras_cadastro")
    v = t.stage(merged.sortWithinPartitions("cnpj"))
    t.publish(v)
    rows.append(("merge", "operadoras_cadastro", spark.read.parquet(v).count()))
    counts = _load(spark, m, f"{root}/warehouse").collect()
    rows += [("load", r["table_name"], r["row_count"]) for r in counts]
    return spark.createDataFrame(rows, "step string, name string, row_count bigint").withColumn(
        "row_count", F.col("row_count").cast("bigint")
    )


__all__ = sorted(
    n for n, v in list(globals().items())
    if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == __name__
)
