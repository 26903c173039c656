"""Ready-to-run jobs over a book folder: one function per job, each ``(spark, root)``.

``root`` is a folder holding the stored tables and logs as ``<name>.parquet``.
Each job reads the whole tables it needs under their declared schemas, runs
under DEFAULT_CLOCK with its default parameters, and returns a DataFrame.
Jobs that write (bulk changes, migrations, dumps, streams) write into a new
folder of their own under the session's shared folder (see
quire.sources.storage) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.clock import DEFAULT_CLOCK, Clock
from quire.functions.repos import decode_repos_keep_null
from quire.operators import changes, compare, context, domains, filters, integrity, ledger, listings, migrations
from quire.operators import receivables, reports, repos, search, settlement
from quire.plans import adhoc, agenda, catch_up, overview
from quire.sources import export
from quire.sources.schemas import CLIENT, TASK
from quire.sources.storage import ensure_checkpoint_dir, run_folder, run_together, write_parquet, write_table
from quire.sources.tables import Tables, load_tables, read_table, table_path
from quire.streaming import payments as payment_stream
from quire.streaming import tasks as task_stream

CLOCK = DEFAULT_CLOCK


def _book(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root)


def _stream_source(root: str, name: str) -> str:
    """A glob matching exactly one table file: stream sources take folders or globs."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def _write_change(spark: SparkSession, job: str, table: str, change: changes.Change) -> DataFrame:
    folder = run_folder(spark, job)
    writes = [
        lambda: write_table(change.table, table, f"{folder}/{table}", recluster=False),
        lambda: change.rejects.write.parquet(f"{folder}/rejects"),
    ]
    if change.changed_ids is None:
        writes.append(lambda: change.report.write.parquet(f"{folder}/report"))
    run_together(writes)
    if change.changed_ids is not None:
        # The report is the changed rows: taken from the written table, the patches are folded only once.
        written = spark.read.schema(change.table.schema).parquet(f"{folder}/{table}")
        changed = written.join(change.changed_ids, "id", "left_semi")
        if table == "project":
            changed = changed.withColumn("repos", decode_repos_keep_null("repos"))
        return write_parquet(changed, f"{folder}/report")
    return spark.read.schema(change.report.schema).parquet(f"{folder}/report")


# ------------------------------------------------------------ ledger and listings


def paid_per_project(spark: SparkSession, root: str) -> DataFrame:
    return ledger.paid_per_project(read_table(spark, root, "payment"))


def open_tasks_per_project(spark: SparkSession, root: str) -> DataFrame:
    return ledger.open_tasks_per_project(read_table(spark, root, "task"))


def client_list(spark: SparkSession, root: str) -> DataFrame:
    return ledger.client_list(_book(spark, root))


def owed_by_client(spark: SparkSession, root: str) -> DataFrame:
    return ledger.owed_by_client(_book(spark, root))


def clients_in_credit(spark: SparkSession, root: str) -> DataFrame:
    return ledger.clients_in_credit(_book(spark, root))


def outstanding_total(spark: SparkSession, root: str) -> DataFrame:
    return ledger.outstanding_total(_book(spark, root))


def project_balance(spark: SparkSession, root: str) -> DataFrame:
    return ledger.project_balance(_book(spark, root))


def unpaid_projects(spark: SparkSession, root: str) -> DataFrame:
    return ledger.unpaid_projects(_book(spark, root))


def task_context(spark: SparkSession, root: str) -> DataFrame:
    return context.task_context(_book(spark, root))


def payment_context(spark: SparkSession, root: str) -> DataFrame:
    return context.payment_context(_book(spark, root))


def project_list(spark: SparkSession, root: str, client_id: int | None = None, status: str | None = "active") -> DataFrame:
    return listings.project_list(_book(spark, root), client_id, status)


def task_list(spark: SparkSession, root: str, project_id: int | None = None, client_id: int | None = None,
              status: str | None = None, due_before: date | None = None, include_done: bool = False,
              limit: int | None = None) -> DataFrame:
    return listings.task_list(_book(spark, root), project_id, client_id, status, due_before, include_done, limit)


def payment_list(spark: SparkSession, root: str, project_id: int | None = None, client_id: int | None = 1,
                 month: str | None = None, limit: int | None = None) -> DataFrame:
    return listings.payment_list(_book(spark, root), project_id=project_id, client_id=client_id, month=month, limit=limit)


def book_search(spark: SparkSession, root: str, words: str = "thanh toan", client_id: int | None = None) -> DataFrame:
    return search.book_search(_book(spark, root), words, client_id)


def project_settlement(spark: SparkSession, root: str) -> DataFrame:
    return settlement.project_settlement(_book(spark, root), CLOCK.tz)


def payment_page_total(spark: SparkSession, root: str) -> DataFrame:
    return listings.payment_page_total(listings.payment_list(_book(spark, root), limit=50))


def optional_filter(spark: SparkSession, root: str) -> DataFrame:
    return filters.optional_filter(_book(spark, root), client_id=1, month="2026-08")


def lookup_by_id(spark: SparkSession, root: str) -> DataFrame:
    finished = read_table(spark, root, "task_change").where(F.col("op") == "done").select("id")
    return filters.lookup_by_id(read_table(spark, root, "task"), finished)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return export.table_scan(_book(spark, root), "payment")


def reference_check(spark: SparkSession, root: str) -> DataFrame:
    return filters.reference_check(
        read_table(spark, root, "task_change"), read_table(spark, root, "task"), read_table(spark, root, "project")
    )


# ------------------------------------------------------------ agenda buckets


def tasks_overdue(spark: SparkSession, root: str) -> DataFrame:
    return filters.tasks_overdue(_book(spark, root), CLOCK)


def tasks_due_today(spark: SparkSession, root: str) -> DataFrame:
    return filters.tasks_due_today(_book(spark, root), CLOCK)


def tasks_in_progress(spark: SparkSession, root: str) -> DataFrame:
    return filters.tasks_in_progress(_book(spark, root))


def tasks_due_soon(spark: SparkSession, root: str) -> DataFrame:
    return filters.tasks_due_soon(_book(spark, root), CLOCK)


def daily_agenda(spark: SparkSession, root: str) -> DataFrame:
    return agenda.daily_agenda(_book(spark, root), CLOCK)


# ------------------------------------------------------------ reports


def money_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.money_summary(_book(spark, root), CLOCK.month)


def project_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.project_stats(_book(spark, root), CLOCK.month, CLOCK)


def task_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.task_stats(_book(spark, root), CLOCK.month, CLOCK)


def client_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_breakdown(_book(spark, root), CLOCK.month)


def recent_months(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_months(_book(spark, root))


def monthly_overview(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    report = overview.monthly_overview(_book(spark, root), CLOCK, month)
    folder = run_folder(spark, "monthly_overview")
    run_together([
        lambda: report.by_client.write.parquet(f"{folder}/by_client"),
        lambda: report.recent_months.write.parquet(f"{folder}/recent_months"),
        lambda: report.summary.write.parquet(f"{folder}/summary"),
    ])
    return spark.read.schema(report.summary.schema).parquet(f"{folder}/summary")


def monthly_income_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_income_history(_book(spark, root))


def client_month_receipts(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_month_receipts(_book(spark, root))


def overview_month_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_month_history(_book(spark, root), CLOCK)


def open_work_by_client(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_work_by_client(_book(spark, root), CLOCK)


def clients_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.clients_by_channel(_book(spark, root))


def paying_clients_per_month_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.paying_clients_per_month_approx(_book(spark, root))


def payment_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_amount_quantiles(_book(spark, root))


def local_calendar(spark: SparkSession, root: str) -> DataFrame:
    task = read_table(spark, root, "task").select("id", "created_at")
    return reports.local_calendar(task, "created_at", CLOCK.tz)


def stamp_as_of(spark: SparkSession, root: str) -> DataFrame:
    return reports.stamp_as_of(read_table(spark, root, "project").select("id"), CLOCK)


def receivables_ageing(spark: SparkSession, root: str) -> DataFrame:
    return receivables.receivables_ageing(_book(spark, root), CLOCK)


def payment_balance_history(spark: SparkSession, root: str) -> DataFrame:
    return receivables.payment_balance_history(_book(spark, root), CLOCK)


def income_restatements(spark: SparkSession, root: str) -> DataFrame:
    return receivables.income_restatements(_book(spark, root), CLOCK.tz)


def client_statements(spark: SparkSession, root: str, client_id: int | None = None,
                      month: str | None = None) -> DataFrame:
    return receivables.client_statements(_book(spark, root), CLOCK.tz, client_id, month)


# ------------------------------------------------------------ repos


def repos_decode(spark: SparkSession, root: str) -> DataFrame:
    return repos.repos_decode(read_table(spark, root, "project"))


def repos_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return repos.repos_duplicates(read_table(spark, root, "project"))


def repos_unnest(spark: SparkSession, root: str) -> DataFrame:
    return repos.repos_unnest(read_table(spark, root, "project"))


def shared_repos(spark: SparkSession, root: str) -> DataFrame:
    return repos.shared_repos(read_table(spark, root, "project"))


# ------------------------------------------------------------ bulk changes


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    return changes.validate_rows(read_table(spark, root, "task_change"))


def client_add(spark: SparkSession, root: str) -> DataFrame:
    change = changes.client_add(_book(spark, root), read_table(spark, root, "client_request"), CLOCK)
    return _write_change(spark, "client_add", "client", change)


def client_update(spark: SparkSession, root: str) -> DataFrame:
    change = changes.client_update(_book(spark, root), read_table(spark, root, "client_request"))
    return _write_change(spark, "client_update", "client", change)


def client_requests_apply(spark: SparkSession, root: str) -> DataFrame:
    change = changes.client_requests_apply(_book(spark, root), read_table(spark, root, "client_request"), CLOCK)
    return _write_change(spark, "client_requests_apply", "client", change)


def project_add(spark: SparkSession, root: str) -> DataFrame:
    change = changes.project_add(_book(spark, root), read_table(spark, root, "project_change"), CLOCK)
    return _write_change(spark, "project_add", "project", change)


def project_update(spark: SparkSession, root: str) -> DataFrame:
    change = changes.project_update(_book(spark, root), read_table(spark, root, "project_change"))
    return _write_change(spark, "project_update", "project", change)


def project_changes_apply(spark: SparkSession, root: str) -> DataFrame:
    change = changes.project_changes_apply(_book(spark, root), read_table(spark, root, "project_change"), CLOCK)
    return _write_change(spark, "project_changes_apply", "project", change)


def task_add(spark: SparkSession, root: str) -> DataFrame:
    change = changes.task_add(_book(spark, root), read_table(spark, root, "task_change"), CLOCK)
    return _write_change(spark, "task_add", "task", change)


def task_update(spark: SparkSession, root: str) -> DataFrame:
    change = changes.task_update(_book(spark, root), read_table(spark, root, "task_change"), CLOCK)
    return _write_change(spark, "task_update", "task", change)


def task_done(spark: SparkSession, root: str) -> DataFrame:
    change = changes.task_done(_book(spark, root), read_table(spark, root, "task_change"), CLOCK)
    return _write_change(spark, "task_done", "task", change)


def task_changes_apply(spark: SparkSession, root: str) -> DataFrame:
    change = changes.task_changes_apply(_book(spark, root), read_table(spark, root, "task_change"), CLOCK)
    return _write_change(spark, "task_changes_apply", "task", change)


def task_log_replay(spark: SparkSession, root: str) -> DataFrame:
    return changes.task_log_replay(read_table(spark, root, "task"), read_table(spark, root, "task_change"))


def payment_requests_apply(spark: SparkSession, root: str) -> DataFrame:
    change = changes.payment_requests_apply(_book(spark, root), read_table(spark, root, "payment_request"), CLOCK)
    return _write_change(spark, "payment_requests_apply", "payment", change)


def _apply_logs(spark: SparkSession, root: str, job: str) -> Tables:
    """The book after all four request logs, each applied to what the one before left."""
    folder = run_folder(spark, job)
    book = _book(spark, root)
    for table, log, apply in (
        ("client", "client_request", changes.client_requests_apply),
        ("project", "project_change", changes.project_changes_apply),
        ("task", "task_change", changes.task_changes_apply),
        ("payment", "payment_request", changes.payment_requests_apply),
    ):
        change = apply(book, read_table(spark, root, log), CLOCK)
        rejects = change.rejects.select(F.lit(log).alias("log"), "seq", "error")
        run_together([
            lambda: write_table(change.table, table, table_path(folder, table), recluster=False),
            lambda: rejects.write.parquet(f"{folder}/rejects/{log}"),
        ])
        book = book.with_table(table, read_table(spark, folder, table))
    return book


def request_logs_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply all four request logs and report every client."""
    return receivables.client_standing(_apply_logs(spark, root, "request_logs_apply"))


def book_compare(spark: SparkSession, root: str, backup: str | None = None) -> DataFrame:
    """What changed in the book since ``backup``; without one, what the waiting requests would change."""
    book = _book(spark, root)
    if backup is None:
        return compare.book_compare(book, _apply_logs(spark, root, "book_compare"))
    return compare.book_compare(_book(spark, catch_up.current_book(spark, backup)), book)


def book_catch_up(spark: SparkSession, root: str, store: str | None = None,
                  instants: Sequence[str] = ("2026-07-31T17:00:00Z", "2026-08-21T18:30:00Z")) -> DataFrame:
    """Keep the book in ``store`` current by one run per instant; by default in a new folder."""
    store = store or run_folder(spark, "book_catch_up")
    return reduce(DataFrame.unionAll, [catch_up.catch_up(spark, root, store, Clock.at(x, CLOCK.tz)) for x in instants])


def domain_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return domains.domain_holdout_accuracy(read_table(spark, root, "labelled_text"))


# ------------------------------------------------------------ integrity


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    return integrity.ledger_audit(_book(spark, root), CLOCK.tz)


def ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    result = integrity.ledger_ingest(_book(spark, root))
    folder = run_folder(spark, "ledger_ingest")
    run_together([
        *(lambda df=df, name=name: write_table(df, name, f"{folder}/curated/{name}")
          for name, df in result.curated.items()),
        lambda: result.quarantine.write.parquet(f"{folder}/quarantine"),
    ], at_once=5)
    return spark.read.schema(result.quarantine.schema).parquet(f"{folder}/quarantine")


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    book = _book(spark, root)
    kept = integrity.cascade_delete(book, "client", filters.id_frame(spark, [1]))
    folder = run_folder(spark, "cascade_delete")
    run_together(lambda df=df, name=name: write_table(df, name, table_path(folder, name), recluster=False)
                 for name, df in kept.items())
    return integrity.removal_counts(book, load_tables(spark, folder))


# ------------------------------------------------------------ migrations


def opening_balance_backfill(spark: SparkSession, root: str) -> DataFrame:
    legacy = read_table(spark, root, "project_legacy")
    folder = run_folder(spark, "opening_balance_backfill")
    opening = migrations.opening_balance_backfill(legacy)
    run_together([
        lambda: write_table(migrations.schema_upgrade(legacy, "project"), "project", f"{folder}/project"),
        lambda: opening.write.parquet(f"{folder}/payment"),
    ])
    return spark.read.schema(opening.schema).parquet(f"{folder}/payment")


def repos_collapse(spark: SparkSession, root: str) -> DataFrame:
    return migrations.repos_collapse(read_table(spark, root, "project"), read_table(spark, root, "repo"))


def schema_upgrade(spark: SparkSession, root: str) -> DataFrame:
    return migrations.schema_upgrade(read_table(spark, root, "project_legacy"), "project")


def _optional_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table the book may not have (older shapes); None when its file is absent."""
    from pyspark.errors import AnalysisException

    try:
        df = read_table(spark, root, name)
        df.schema
        return df
    except AnalysisException:
        return None


def _write_upgraded_book(spark: SparkSession, root: str, folder: str) -> Tables:
    """Write a legacy book in the current shape, without tasks, and load it."""
    legacy = read_table(spark, root, "project_legacy")
    projects, _ = migrations.legacy_migration(legacy, read_table(spark, root, "repo"))
    clients = _optional_table(spark, root, "client_legacy")
    if clients is None:
        clients = spark.createDataFrame([], CLIENT)
    upgraded = {
        "client": migrations.schema_upgrade(clients, "client"),
        "project": migrations.stored_projects(projects),
        "task": spark.createDataFrame([], TASK),
        "payment": migrations.opening_payments(legacy),
    }
    run_together(lambda df=df, name=name: write_table(df, name, table_path(folder, name))
                 for name, df in upgraded.items())
    return load_tables(spark, folder)


def legacy_migration(spark: SparkSession, root: str) -> DataFrame:
    book = _write_upgraded_book(spark, root, run_folder(spark, "legacy_migration"))
    return migrations.listed_projects(book.project)


def legacy_book_upgrade(spark: SparkSession, root: str) -> DataFrame:
    book = _write_upgraded_book(spark, root, run_folder(spark, "legacy_book_upgrade"))
    return migrations.reconcile_upgrade(book, read_table(spark, root, "project_legacy"))


# ------------------------------------------------------------ export, reload, ad-hoc SQL


def export_counts(spark: SparkSession, root: str) -> DataFrame:
    return export.export_counts(_book(spark, root))


def json_dump(spark: SparkSession, root: str) -> DataFrame:
    dump, _ = export.write_json_dump(_book(spark, root), run_folder(spark, "json_dump"))
    return dump


def sql_dump(spark: SparkSession, root: str) -> DataFrame:
    # Sorted once and checkpointed: the text file and the returned rows read the
    # same ordered partitions.
    ensure_checkpoint_dir(spark)
    statements = export.sql_dump(_book(spark, root)).checkpoint(eager=True)
    statements.select("statement").write.mode("errorifexists").text(run_folder(spark, "sql_dump"))
    return statements


def dump_restore(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "dump_restore")
    export.write_json_dump(_book(spark, root), f"{folder}/dump")
    restored, counts = export.read_json_dump(spark, f"{folder}/dump")
    run_together(lambda df=df, name=name: write_table(df, name, f"{folder}/restored/{name}")
                 for name, df in restored.items())
    return write_parquet(export.reconcile(export.read_snapshot(spark, f"{folder}/restored"), counts),
                         f"{folder}/reconciled")


def dataset_reload(spark: SparkSession, root: str) -> DataFrame:
    _, counts = export.dataset_reload(_book(spark, root), run_folder(spark, "dataset_reload"))
    return counts


def adhoc_sql(spark: SparkSession, root: str,
              sql: str = "SELECT status, count(*) AS n FROM project GROUP BY status",
              params: Sequence[object] | None = None) -> DataFrame:
    return adhoc.adhoc_sql(spark, _book(spark, root), sql, params)


def adhoc_sql_preview(spark: SparkSession, root: str) -> DataFrame:
    result = adhoc.adhoc_sql(spark, _book(spark, root), "SELECT id, name FROM client ORDER BY id")
    return adhoc.preview_summary(spark, result)


# ------------------------------------------------------------ streams


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def payment_stream_balances(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "payment_stream_balances")
    stream = payment_stream.PaymentStream(f"{folder}/checkpoint", f"{folder}/landed")
    book = _book(spark, root)
    _run(payment_stream.start_payment_stream(spark, _stream_source(root, "payment_request"), CLOCK, stream))
    _run(payment_stream.start_running_totals(spark, stream, "project"))
    return payment_stream.live_balances(spark, book, stream)


def payment_stream_monthly_income(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "payment_stream_monthly_income")
    stream = payment_stream.PaymentStream(f"{folder}/checkpoint", f"{folder}/landed")
    book = _book(spark, root)
    _run(payment_stream.start_payment_stream(spark, _stream_source(root, "payment_request"), CLOCK, stream))
    _run(payment_stream.start_running_totals(spark, stream, "month"))
    return payment_stream.live_monthly_income(spark, book, stream)


def task_change_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "task_change_stream")
    stream = task_stream.TaskStream(f"{folder}/checkpoint", f"{folder}/landed")
    task = read_table(spark, root, "task")
    _run(task_stream.start_task_stream(spark, _stream_source(root, "task_change"), stream))
    return task_stream.current_tasks(spark, task, stream)
