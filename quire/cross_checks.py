"""Cross-check SQL (DuckDB) per job name: each states a job's result in an independent engine.

Each statement reads the stored tables as views under their own names and
uses the job's default parameters and clock. Jobs whose result cannot be
stated exactly (approximate counts and quantiles) have no entry here, nor have jobs that tests
compare with rows worked out in plain Python.
"""

from quire.operators import changes, filters, integrity, ledger, migrations, receivables, reports, repos
from quire.plans import adhoc
from quire.sources import export
from quire.streaming import payments

CROSS_CHECKS: dict[str, str] = {
    "unpaid_projects": ledger.UNPAID_PROJECTS_SQL,
    "optional_filter": filters.PAYMENTS_OF_CLIENT_IN_MONTH_SQL,
    "lookup_by_id": filters.FINISHED_TASK_ROWS_SQL,
    "reference_check": filters.REFERENCE_CHECK_SQL,
    "monthly_income_history": reports.MONTHLY_INCOME_HISTORY_SQL,
    "client_month_receipts": reports.CLIENT_MONTH_RECEIPTS_SQL,
    "overview_month_history": reports.OVERVIEW_MONTH_HISTORY_SQL,
    "open_work_by_client": reports.OPEN_WORK_BY_CLIENT_SQL,
    "clients_by_channel": reports.CLIENTS_BY_CHANNEL_SQL,
    "local_calendar": reports.TASK_LOCAL_CALENDAR_SQL,
    "stamp_as_of": reports.PROJECT_STAMP_SQL,
    "repos_decode": repos.REPOS_DECODE_SQL,
    "repos_duplicates": repos.REPOS_DUPLICATES_SQL,
    "repos_unnest": repos.REPOS_UNNEST_SQL,
    "shared_repos": repos.SHARED_REPOS_SQL,
    "opening_balance_backfill": migrations.OPENING_BALANCE_SQL,
    "repos_collapse": migrations.REPO_LISTS_SQL,
    "schema_upgrade": migrations.UPGRADED_LEGACY_PROJECTS_SQL,
    "legacy_migration": migrations.MIGRATED_LEGACY_PROJECTS_SQL,
    "legacy_book_upgrade": migrations.UPGRADED_BOOK_SQL,
    "receivables_ageing": receivables.RECEIVABLES_AGEING_SQL,
    "payment_balance_history": receivables.PAYMENT_BALANCE_HISTORY_SQL,
    "income_restatements": receivables.INCOME_RESTATEMENTS_SQL,
    "client_statements": receivables.CLIENT_STATEMENTS_SQL,
    "ledger_audit": integrity.LEDGER_AUDIT_SQL,
    "ledger_ingest": integrity.LEDGER_QUARANTINE_SQL,
    "cascade_delete": integrity.CLIENT_CASCADE_SQL,
    "export_counts": export.BOOK_COUNTS_SQL,
    "dataset_reload": export.BOOK_COUNTS_SQL,
    "dump_restore": export.RESTORE_RECONCILIATION_SQL,
    "table_scan": export.PAYMENT_SCAN_SQL,
    "sql_dump": export.INSERT_STATEMENTS_SQL,
    "json_dump": export.JSON_LINES_SQL,
    "adhoc_sql": adhoc.PROJECTS_BY_STATUS_SQL,
    "adhoc_sql_preview": adhoc.CLIENT_PREVIEW_SQL,
    "validate_rows": changes.TASK_ADD_ERRORS_SQL,
    "client_add": changes.CLIENT_ADD_SQL,
    "client_update": changes.CLIENT_UPDATE_SQL,
    "project_add": changes.PROJECT_ADD_SQL,
    "project_update": changes.PROJECT_UPDATE_SQL,
    "task_add": changes.TASK_ADD_SQL,
    "task_update": changes.TASK_UPDATE_SQL,
    "task_done": changes.TASK_DONE_SQL,
    "task_log_replay": changes.TASK_LOG_REPLAY_SQL,
    "task_change_stream": changes.TASK_LOG_REPLAY_SQL,
    "payment_requests_apply": changes.PAYMENT_REQUESTS_APPLY_SQL,
    "client_requests_apply": changes.CLIENT_BATCH_OUTCOMES_SQL,
    "project_changes_apply": changes.PROJECT_BATCH_OUTCOMES_SQL,
    "task_changes_apply": changes.TASK_BATCH_OUTCOMES_SQL,
    "payment_stream_balances": payments.STREAMED_BALANCES_SQL,
    "payment_stream_monthly_income": payments.STREAMED_MONTHLY_INCOME_SQL,
}
