"""Migrations from the older shapes: opening balances, repo lists and missing columns."""

from datetime import date, datetime, timezone

from quire.operators import migrations
from quire.sources.schemas import CLIENT, CLIENT_LEGACY, PROJECT_LEGACY, REPO

UTC = timezone.utc


def test_legacy_clients_gain_null_contacts(spark):
    # Made-up legacy client rows.
    legacy = spark.createDataFrame([(1, "Mai", "0901", None, datetime(2025, 1, 1, tzinfo=UTC))], CLIENT_LEGACY)
    upgraded = migrations.schema_upgrade(legacy, "client")
    assert upgraded.columns == [f.name for f in CLIENT.fields]
    row = upgraded.first()
    assert (row.name, row.phone, row.telegram, row.zalo, row.facebook) == ("Mai", "0901", None, None, None)


def test_legacy_projects_migrate(spark):
    created = datetime(2025, 3, 31, 20, 0, tzinfo=UTC)  # already April 1st in UTC+7
    legacy = spark.createDataFrame([
        (1, 1, "A", "active", 100, 40, None, created),
        (2, 1, "B", "done", 100, 0, "n", created),
        (3, 2, "C", "paused", 50, -5, None, created),
    ], PROJECT_LEGACY)
    links = spark.createDataFrame([
        (20, 1, "https://x/b", None, created), (10, 1, "https://x/A", None, created),
        (11, 1, "https://x/a", "docs", created), (30, 9, "https://x/orphan", None, created),
    ], REPO)
    projects, opening = migrations.legacy_migration(legacy, links)
    rows = {r.id: r for r in projects.collect()}
    assert rows[1].repos == ["https://x/A", "https://x/a", "https://x/b"]
    assert rows[2].repos is None and rows[2].description is None and rows[2].note == "n"
    assert "amount_paid" not in projects.columns
    assert [(r.project_id, r.amount, r.paid_date) for r in opening.collect()] == [(1, 40, date(2025, 3, 31))]
    assert opening.first().note == migrations.OPENING_BALANCE_NOTE


def test_legacy_migration_job_upgrades_legacy_clients_when_present(spark, data_dir, scratch):
    import os

    from quire import jobs
    from quire.sources.tables import read_table

    book = os.path.join(scratch, "legacy-book")
    for name in ("project_legacy", "repo"):
        read_table(spark, os.path.join(data_dir, "sf0.001"), name).write.parquet(f"{book}/{name}.parquet")
    import glob

    from quire.sources.storage import shared_root

    def written_clients():
        runs = shared_root(spark).replace("file:", "") + "/quire-runs/legacy_migration/*/client.parquet"
        return sorted(glob.glob(runs))

    assert jobs.legacy_migration(spark, book).count() == 40
    before = written_clients()
    # Made-up legacy client rows.
    spark.createDataFrame([(1, "Mai", None, None, datetime(2025, 1, 1, tzinfo=UTC))], CLIENT_LEGACY) \
        .write.parquet(f"{book}/client_legacy.parquet")
    assert jobs.legacy_migration(spark, book).count() == 40
    new = [p for p in written_clients() if p not in before]
    assert len(new) == 1
    client = spark.read.parquet(new[0])
    assert client.columns == [f.name for f in CLIENT.fields]
    assert [(r.name, r.telegram, r.zalo, r.facebook) for r in client.collect()] == [("Mai", None, None, None)]
