"""Bulk writes: batches of add, patch and finish requests applied in seq order.

A request lists the fields it supplies in ``set_fields``; a listed field whose
value is null clears it, an unlisted one keeps the stored value. A bad request
never fails its batch: it is labelled with the first failing check and set
aside. Several patches to one key are folded before they meet the table, per
field "the latest listed value by seq wins", with combinable aggregates, so a
hot key is pre-aggregated on every executor instead of landing in one task.

New ids are the largest stored id plus the rank of ``seq`` among accepted
adds; ranks are computed per range of seq (see quire.functions.sequencing).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.clock import Clock
from quire.functions.repos import decode_repos_keep_null, encode_repos, first_repeat
from quire.functions.sequencing import in_ranges, number_rows, running_sum
from quire.functions.validation import first_error, in_domain, is_blank, is_real_day, listed, real_day
from quire.operators.ledger import paid_per_project
from quire.sources.storage import ensure_checkpoint_dir
from quire.sources.schemas import CLIENT, PAYMENT, PROJECT, PROJECT_STATUSES, TASK, TASK_STATUSES
from quire.sources.tables import Tables


@dataclass(frozen=True)
class Change:
    """Result of a bulk write: the new table, a per-request report and the rejects (seq, error).

    Where the report is the changed rows, ``changed_ids`` names them, so that they can be
    taken from the new table once it is written.
    """

    table: DataFrame
    report: DataFrame
    rejects: DataFrame
    changed_ids: DataFrame | None = None


def _columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


def _top_id(stored: DataFrame) -> int:
    """Largest stored id (0 for an empty table): one scalar back to the driver."""
    return stored.agg(F.max("id")).first()[0] or 0


def _known(df: DataFrame, key: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``key`` name one of ``ids``' id values, which are unique.

    Without an aggregation on either side, Spark can split a hot key.
    """
    known = ids.select(F.col("id").alias("_known_id"), F.lit(True).alias(flag))
    return (
        df.join(known, F.col(key) == F.col("_known_id"), "left")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        .drop("_known_id")
    )


def _visible(updates: DataFrame, stored: DataFrame, added: DataFrame, flag: str = "_exists") -> DataFrame:
    """Add boolean ``flag``: does the request's id name a stored row, or one added at a smaller seq.

    ``added`` holds (seq, id) of the adds accepted in the same batch; their ids
    are new, so each request matches at most one of them.
    """
    adds = added.select(F.col("id").alias("_added_id"), F.col("seq").alias("_added_seq"))
    return (
        _known(updates, "id", stored, "_stored")
        .join(adds, F.col("id") == F.col("_added_id"), "left")
        .withColumn(flag, F.col("_stored") | F.coalesce(F.col("_added_seq") < F.col("seq"), F.lit(False)))
        .drop("_stored", "_added_id", "_added_seq")
    )


def _allocate(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Give accepted adds new ids: largest stored id plus their rank by seq."""
    top = _top_id(stored)
    ranked = number_rows(accepted.drop("id"), "seq", "_rank")
    return ranked.withColumn("id", F.lit(top) + F.col("_rank")).drop("_rank")


def _settle(labelled: DataFrame) -> DataFrame:
    """Materialize labelled requests once (a checkpoint in the session's shared folder).

    The new table, the report and the rejects all read these same rows, so the
    checks against stored ids run once, and a lost executor never re-derives a
    different labelling.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    return labelled.checkpoint(eager=True)


def _given(field: str) -> Column:
    """The request's value for ``field`` when listed, else null."""
    return F.when(listed(field), F.col(field))


def _rejects(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("error").isNotNull()).select("seq", "error")


def _latest(field: str, applies: Column) -> Column:
    """Latest value of ``field`` by seq among rows where ``applies``; null struct if none.

    The value is wrapped in a struct so that "set to null" and "never set" stay
    apart.
    """
    return F.max_by(F.struct(F.col(field).alias("v")), F.when(applies, F.col("seq")))


def _patched(field: str, folded: str) -> Column:
    """New value: the folded patch when there is one, else the stored value."""
    return F.when(F.col(folded).isNotNull(), F.col(f"{folded}.v")).otherwise(F.col(field))


def _split_touched(folded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(whole new table, changed rows) from fold_task_events(..., whole_table=True)."""
    return folded.drop("_touched"), folded.where(F.col("_touched")).drop("_touched")


# ---------------------------------------------------------------- clients

CLIENT_FIELDS = ("name", "phone", "telegram", "zalo", "facebook", "note")


def client_add(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Append clients from add requests; names may repeat; blank names are rejected."""
    adds = requests.where(F.col("op") == "add")
    labelled = adds.withColumn(
        "error", first_error(("missing_name", ~listed("name") | is_blank("name")))
    )
    labelled = _settle(labelled)
    accepted = _allocate(
        labelled.where(F.col("error").isNull()).select(
            "seq", *(_given(f).alias(f) for f in CLIENT_FIELDS)
        ),
        t.client,
    ).withColumn("created_at", F.lit(clock.now))
    report_cols = ["id", *CLIENT_FIELDS, "created_at"]
    report = (
        labelled.select("seq", "error")
        .join(accepted.select("seq", *report_cols), "seq", "left")
        .select(
            "seq",
            F.when(F.col("error").isNull(), F.lit("added")).otherwise(F.lit("rejected")).alias("status"),
            "error",
            *report_cols,
        )
    )
    table = t.client.unionByName(accepted.select(*_columns(CLIENT)))
    return Change(table, report, _rejects(labelled))


def _label_client_updates(updates: DataFrame) -> DataFrame:
    """Label patches that already carry ``_exists``."""
    return updates.withColumn(
        "error",
        first_error(
            ("blank_name", listed("name") & is_blank("name")),
            ("empty_patch", F.size("set_fields") == 0),
            ("unknown_client", ~F.col("_exists")),
        ),
    )


def _fold_client_patches(base: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new table, changed rows) after applying accepted patches in seq order."""
    folded = accepted.groupBy("id").agg(
        *(_latest(f, listed(f)).alias(f"_{f}") for f in CLIENT_FIELDS)
    )
    patched_cols = [
        _patched(c, f"_{c}").alias(c) if c in CLIENT_FIELDS else F.col(c) for c in _columns(CLIENT)
    ]
    marked = base.join(folded.withColumn("_hit", F.lit(True)), "id", "left").select(
        *patched_cols, F.col("_hit").isNotNull().alias("_touched"))
    return _split_touched(marked)


def client_update(t: Tables, requests: DataFrame) -> Change:
    """Patch clients from update requests in seq order; report the changed rows."""
    updates = requests.where(F.col("op") == "update")
    labelled = _label_client_updates(_known(updates, "id", t.client, "_exists"))
    labelled = _settle(labelled)
    table, changed = _fold_client_patches(t.client, labelled.where(F.col("error").isNull()))
    return Change(table, changed, _rejects(labelled), labelled.where(F.col("error").isNull()).select("id"))


def client_requests_apply(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Apply client adds and patches together, in seq order.

    A patch may name a client added earlier in the same batch. The report
    gives each request's outcome: seq, op, id, status and error.
    """
    added = client_add(t, requests, clock)
    new_rows = added.report.where(F.col("status") == "added").select("seq", "id")
    base = added.table
    updates = requests.where(F.col("op") == "update")
    # A patch may only see clients stored before the batch or added at a smaller seq.
    labelled = _label_client_updates(_visible(updates, t.client, new_rows))
    labelled = _settle(labelled)
    table, _ = _fold_client_patches(base, labelled.where(F.col("error").isNull()))
    report = added.report.select("seq", F.lit("add").alias("op"), "id", "status", "error").unionByName(
        labelled.select(
            "seq", "op", "id",
            F.when(F.col("error").isNull(), F.lit("updated")).otherwise(F.lit("rejected")).alias("status"),
            "error",
        )
    )
    return Change(table, report, added.rejects.unionByName(_rejects(labelled)))


# ---------------------------------------------------------------- projects

PROJECT_ADD_FIELDS = ("amount_total", "description", "note", "repos")


def project_add(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Append projects: always active, price 0 unless given, after checking client and repos."""
    adds = _known(requests.where(F.col("op") == "add"), "client_id", t.client, "_client")
    labelled = adds.withColumn(
        "error",
        first_error(
            ("missing_name", ~listed("name") | is_blank("name")),
            ("negative_price", listed("amount_total") & (F.col("amount_total") < 0)),
            ("unknown_client", ~F.col("_client")),
            ("duplicate_url", listed("repos") & first_repeat("repos").isNotNull()),
        ),
    )
    labelled = _settle(labelled)
    accepted = _allocate(
        labelled.where(F.col("error").isNull()).select(
            "seq", "client_id", "name",
            F.lit("active").alias("project_status"),
            F.coalesce(_given("amount_total"), F.lit(0).cast("bigint")).alias("amount_total"),
            _given("description").alias("description"),
            _given("note").alias("note"),
            _given("repos").alias("repos"),
        ),
        t.project,
    ).withColumn("created_at", F.lit(clock.now))
    report_cols = ["id", "client_id", "name", "project_status", "amount_total", "description",
                   "note", "repos", "created_at"]
    report = (
        labelled.select("seq", "error")
        .join(accepted.select("seq", *report_cols), "seq", "left")
        .select(
            "seq",
            F.when(F.col("error").isNull(), F.lit("added")).otherwise(F.lit("rejected")).alias("status"),
            "error",
            *report_cols,
        )
    )
    stored = accepted.select(
        "id", "client_id", "name", F.col("project_status").alias("status"), "amount_total", "note",
        "created_at", "description", encode_repos("repos").alias("repos"),
    )
    return Change(t.project.unionByName(stored), report, _rejects(labelled))


def _label_project_updates(updates: DataFrame) -> DataFrame:
    """Label patches that already carry ``_exists``."""
    return updates.withColumn(
        "error",
        first_error(
            ("missing_name", listed("name") & is_blank("name")),
            ("bad_status", listed("status") & F.col("status").isNotNull()
             & ~in_domain("status", PROJECT_STATUSES)),
            ("negative_price", listed("amount_total") & (F.col("amount_total") < 0)),
            ("duplicate_url", listed("repos") & first_repeat("repos").isNotNull()),
            ("empty_patch", F.size("set_fields") == 0),
            ("unknown_project", ~F.col("_exists")),
        ),
    )


def _fold_project_patches(base: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new stored table, changed rows with repos as a list) after the accepted patches.

    A listed null status, price or repos keeps the stored value; repos replaces
    the whole list.
    """
    folded = accepted.groupBy("id").agg(
        _latest("name", listed("name")).alias("_name"),
        _latest("status", listed("status") & F.col("status").isNotNull()).alias("_status"),
        _latest("amount_total", listed("amount_total") & F.col("amount_total").isNotNull()).alias("_amount_total"),
        _latest("description", listed("description")).alias("_description"),
        _latest("note", listed("note")).alias("_note"),
        _latest("repos", listed("repos") & F.col("repos").isNotNull()).alias("_repos"),
    )
    patchable = ("name", "status", "amount_total", "description", "note")
    cols = [_patched(c, f"_{c}").alias(c) if c in patchable else F.col(c) for c in _columns(PROJECT)]
    marked = base.join(folded.withColumn("_hit", F.lit(True)), "id", "left").withColumn(
        "_touched", F.col("_hit").isNotNull())
    stored_repos = F.when(F.col("_repos").isNotNull(), encode_repos("_repos.v")).otherwise(F.col("repos"))
    list_repos = F.when(F.col("_repos").isNotNull(), F.col("_repos.v")).otherwise(decode_repos_keep_null("repos"))
    columns = list(zip(_columns(PROJECT), cols))
    table = marked.select(*(stored_repos.alias("repos") if c == "repos" else col for c, col in columns))
    changed = marked.where("_touched").select(*(list_repos.alias("repos") if c == "repos" else col
                                                for c, col in columns))
    return table, changed


def project_update(t: Tables, requests: DataFrame) -> Change:
    """Patch projects in seq order; repos replaces the whole list; the client never changes."""
    labelled = _label_project_updates(_known(requests.where(F.col("op") == "update"), "id", t.project, "_exists"))
    labelled = _settle(labelled)
    table, changed = _fold_project_patches(t.project, labelled.where(F.col("error").isNull()))
    return Change(table, changed, _rejects(labelled), labelled.where(F.col("error").isNull()).select("id"))


def project_changes_apply(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Apply project adds and patches together in seq order; a patch may name an earlier add."""
    added = project_add(t, requests, clock)
    new_rows = added.report.where(F.col("status") == "added").select("seq", "id")
    updates = requests.where(F.col("op") == "update")
    labelled = _label_project_updates(_visible(updates, t.project, new_rows))
    labelled = _settle(labelled)
    table, _ = _fold_project_patches(added.table, labelled.where(F.col("error").isNull()))
    report = added.report.select("seq", F.lit("add").alias("op"), "id", "status", "error").unionByName(
        labelled.select(
            "seq", "op", "id",
            F.when(F.col("error").isNull(), F.lit("updated")).otherwise(F.lit("rejected")).alias("status"),
            "error",
        )
    )
    return Change(table, report, added.rejects.unionByName(_rejects(labelled)))


# ---------------------------------------------------------------- tasks

TASK_FIELDS = ("title", "status", "due_date", "note", "project_id")


def validate_rows(requests: DataFrame, table: str = "task") -> DataFrame:
    """(seq, error) for each add request of ``table``: its first input-shape error, or null.

    Only the shape of the request is checked here (required fields, blank text,
    status domain, non-negative price, real dates); references to other rows
    are checked by the writes themselves.
    """
    if table == "payment":
        return requests.dropDuplicates(["seq"]).select("seq", _payment_shape().alias("error"))
    shapes = {"task": _task_add_shape, "project": _project_add_shape, "client": _client_add_shape}
    if table not in shapes:
        raise ValueError(f"no add requests are known for table {table!r}")
    return requests.where(F.col("op") == "add").select("seq", shapes[table]().alias("error"))


def _client_add_shape() -> Column:
    return first_error(("missing_name", ~listed("name") | is_blank("name")))


def _project_add_shape() -> Column:
    return first_error(
        ("missing_name", ~listed("name") | is_blank("name")),
        ("negative_price", listed("amount_total") & (F.col("amount_total") < 0)),
        ("duplicate_url", listed("repos") & first_repeat("repos").isNotNull()),
    )


def _payment_shape() -> Column:
    return first_error(
        ("missing_field", F.col("project_id").isNull() | F.col("amount").isNull()),
        ("bad_date", F.col("paid_date").isNotNull() & ~is_real_day("paid_date")),
        ("zero_amount", F.col("amount") == 0),
    )


def _task_add_shape() -> Column:
    return first_error(
        ("missing_title", ~listed("title") | F.col("title").isNull()),
        ("blank_title", is_blank("title")),
        ("bad_status", listed("status") & ~in_domain("status", TASK_STATUSES)),
        ("bad_date", listed("due_date") & F.col("due_date").isNotNull() & ~is_real_day("due_date")),
    )


def task_add(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Append tasks: default status todo, never a done time; title, status, date and project checked."""
    adds = requests.where(F.col("op") == "add").withColumn("_project", _given("project_id"))
    adds = _known(adds, "_project", t.project, "_project_ok")
    labelled = adds.withColumn(
        "error",
        F.coalesce(
            _task_add_shape(),
            first_error(("unknown_project", F.col("_project").isNotNull() & ~F.col("_project_ok"))),
        ),
    )
    labelled = _settle(labelled)
    accepted = _allocate(
        labelled.where(F.col("error").isNull()).select(
            "seq",
            F.col("_project").alias("project_id"),
            "title",
            F.coalesce(_given("status"), F.lit("todo")).alias("status"),
            real_day(_given("due_date")).alias("due_date"),
            _given("note").alias("note"),
        ),
        t.task,
    ).withColumn("created_at", F.lit(clock.now)).withColumn("done_at", F.lit(None).cast("timestamp"))
    report_cols = _columns(TASK)
    report = (
        labelled.select("seq", "error")
        .join(accepted.select("seq", *report_cols), "seq", "left")
        .select(
            "seq",
            F.when(F.col("error").isNull(), F.lit("added")).otherwise(F.lit("rejected")).alias("status_code"),
            "error",
            *report_cols,
        )
    )
    return Change(t.task.unionByName(accepted.select(*report_cols)), report, _rejects(labelled))


def _task_update_shape(require_known_project: bool) -> list[tuple[str, Column]]:
    checks = [
        ("blank_title", listed("title") & is_blank("title")),
        ("bad_status", listed("status") & ~in_domain("status", TASK_STATUSES)),
        ("bad_date", listed("due_date") & F.col("due_date").isNotNull() & ~is_real_day("due_date")),
    ]
    if require_known_project:
        checks.append(("unknown_project", listed("project_id") & F.col("project_id").isNotNull()
                       & ~F.col("_project_ok")))
    checks.append(("empty_patch", F.size("set_fields") == 0))
    return checks


def _status_changes(events: DataFrame, stamp: str, parts: int | None = None) -> DataFrame:
    """What decides each task's status and done_at: ``_u``, ``_last_done`` and ``_first_done_at``.

    ``_u`` is the last update that lists a status (seq, status, at), ``_last_done`` the seq of the last finish and
    ``_first_done_at`` the stamp of the first finish after ``_u``. Each range of seq is summed up by
    itself, and a task's ranges are then put together, so the events of a hot task never meet in one place.
    """
    sets = (F.col("op") == "update") & listed("status")
    done = F.col("op") == "done"
    ranged = in_ranges(events.where(sets | done).select(
        "id", "seq", sets.alias("_sets"), F.struct("seq", "status", F.col(stamp).alias("at")).alias("_event")), "seq", parts)
    last_set = F.max(F.when(F.col("_sets"), F.col("seq"))).over(Window.partitionBy("id", "_part"))
    finish = ~F.col("_sets")
    summaries = ranged.withColumn("_set_at", last_set).groupBy("id", "_part").agg(
        F.max(F.when(F.col("_sets"), F.col("_event"))).alias("u"),
        F.max(F.when(finish, F.col("seq"))).alias("last_done"),
        F.min(F.when(finish & (F.col("_set_at").isNull() | (F.col("seq") > F.col("_set_at"))), F.col("_event"))).alias("first"),
    )
    # A task has at most one summary per range.
    together = summaries.groupBy("id").agg(
        F.max("u").alias("_u"), F.max("last_done").alias("_last_done"), F.collect_list("first").alias("_firsts"))
    after = F.filter("_firsts", lambda x: F.col("_u").isNull() | (x.seq > F.col("_u.seq")))
    return together.select("id", "_u", "_last_done", F.array_min(after)["at"].alias("_first_done_at"))


def fold_task_events(base: DataFrame, events: DataFrame, stamp: str, whole_table: bool = False) -> DataFrame:
    """Final state of every task touched by ``events``, as if applied one at a time by seq.

    With ``whole_table`` every task of ``base`` is returned, untouched ones
    unchanged, plus a boolean ``_touched`` column: one pass over the table
    gives both the new table and the changed rows.

    ``events`` are valid requests on tasks of ``base``: op 'update' (with
    set_fields and values, due_date already a date) or 'done'. ``stamp`` names
    the timestamp column a status change writes to done_at.

    Fields: the latest listed value wins. Status and done_at follow the last
    update that lists a status (U): if U set 'done', done_at is U's stamp and
    later finishes change nothing; otherwise the first finish after U (if any)
    sets 'done' and its stamp. With no such update, the first finish applies
    only if the stored status was not 'done'.
    """
    upd = F.col("op") == "update"
    per_task = events.groupBy("id").agg(
        *(_latest(f, upd & listed(f)).alias(f"_{f}") for f in ("title", "due_date", "note", "project_id")),
    )
    folded = per_task.join(_status_changes(events, stamp), "id", "left")
    has_u = F.col("_u").isNotNull()
    ends_done = F.col("_last_done").isNotNull() & (~has_u | (F.col("_last_done") > F.col("_u.seq")))
    status = (
        F.when(ends_done, F.lit("done")).when(has_u, F.col("_u.status")).otherwise(F.col("status"))
    )
    done_at = (
        F.when(has_u & (F.col("_u.status") == "done"), F.col("_u.at"))
        .when(has_u, F.col("_first_done_at"))
        .when(F.col("_last_done").isNotNull() & (F.col("status") != "done"), F.col("_first_done_at"))
        .otherwise(F.col("done_at"))
    )
    out = []
    for c in _columns(TASK):
        if c == "status":
            out.append(status.alias(c))
        elif c == "done_at":
            out.append(done_at.alias(c))
        elif c in ("title", "due_date", "note", "project_id"):
            out.append(_patched(c, f"_{c}").alias(c))
        else:
            out.append(F.col(c))
    if whole_table:
        return base.join(folded.withColumn("_hit", F.lit(True)), "id", "left").select(
            *out, F.col("_hit").isNotNull().alias("_touched"))
    return base.join(folded, "id", "inner").select(*out)


def _as_event(df: DataFrame) -> DataFrame:
    """Requests in the shape fold_task_events reads, with due_date as a date."""
    return df.select(
        "seq", "id", "op", "set_fields", "title", "status",
        F.when(listed("due_date"), real_day("due_date")).alias("due_date"),
        "note", "project_id", "_stamp",
    )


def task_update(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Patch, move or detach tasks; listing status 'done' stamps done_at now, another clears it."""
    updates = _known(requests.where(F.col("op") == "update"), "project_id", t.project, "_project_ok")
    updates = _known(updates, "id", t.task, "_exists")
    labelled = updates.withColumn(
        "error",
        first_error(*_task_update_shape(True), ("unknown_task", ~F.col("_exists"))),
    )
    labelled = _settle(labelled)
    events = _as_event(labelled.where(F.col("error").isNull()).withColumn("_stamp", F.lit(clock.now)))
    table, changed = _split_touched(fold_task_events(t.task, events, "_stamp", whole_table=True))
    return Change(table, changed, _rejects(labelled), labelled.where(F.col("error").isNull()).select("id"))


def task_done(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Finish tasks; one already done is untouched, even with a null done time."""
    dones = _known(requests.where(F.col("op") == "done"), "id", t.task, "_exists")
    labelled = dones.withColumn("error", first_error(("unknown_task", ~F.col("_exists"))))
    labelled = _settle(labelled)
    named = labelled.where(F.col("error").isNull()).select("id").distinct().withColumn("_hit", F.lit(True))
    hit = F.col("_hit").isNotNull()
    finish = hit & (F.col("status") != "done")
    marked = t.task.join(named, "id", "left").select(*(
        F.when(finish, F.lit("done")).otherwise(F.col("status")).alias(c) if c == "status"
        else F.when(finish, F.lit(clock.now)).otherwise(F.col("done_at")).alias(c) if c == "done_at"
        else F.col(c)
        for c in _columns(TASK)
    ), hit.alias("_touched"))
    table, changed = _split_touched(marked)
    return Change(table, changed, _rejects(labelled), labelled.where(F.col("error").isNull()).select("id"))


def task_log_replay(task: DataFrame, changes: DataFrame) -> DataFrame:
    """State that applying a log of task updates and finishes one at a time would leave.

    Only updates and finishes of stored tasks count; an update is skipped if it
    lists nothing or carries an invalid value (blank title, status outside the
    domain, unreal date). done_at takes each request's own ``at``.
    """
    # Requests naming no stored task fold into rows that the final join with the
    # stored tasks drops, so they need no separate existence check.
    events = changes.where(F.col("op").isin("update", "done"))
    valid = (F.col("op") == "done") | first_error(*_task_update_shape(False)).isNull()
    return fold_task_events(task, _as_event(events.where(valid).withColumn("_stamp", F.col("at"))), "_stamp")


def task_changes_apply(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Apply task adds, patches and finishes together in seq order.

    Adds are validated and numbered first; patches and finishes may name a task
    added at a smaller seq. Status changes stamp done_at with the clock's now.
    The report gives each request's outcome: seq, op, id, status and error.
    """
    added = task_add(t, requests, clock)
    new_rows = added.report.where(F.col("status_code") == "added").select("seq", "id")
    later = requests.where(F.col("op").isin("update", "done"))
    later = _known(later, "project_id", t.project, "_project_ok")
    later = _visible(later, t.task, new_rows)
    is_update = F.col("op") == "update"
    shape = first_error(*_task_update_shape(True))
    labelled = later.withColumn(
        "error",
        F.coalesce(F.when(is_update, shape), first_error(("unknown_task", ~F.col("_exists")))),
    )
    labelled = _settle(labelled)
    events = _as_event(labelled.where(F.col("error").isNull()).withColumn("_stamp", F.lit(clock.now)))
    table, _ = _split_touched(fold_task_events(added.table, events, "_stamp", whole_table=True))
    report = added.report.select("seq", F.lit("add").alias("op"), "id",
                                 F.col("status_code").alias("status"), "error").unionByName(
        labelled.select(
            "seq", "op", "id",
            F.when(F.col("error").isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
            "error",
        )
    )
    return Change(table, report, added.rejects.unionByName(_rejects(labelled)))


# ---------------------------------------------------------------- payments


def payment_requests_apply(t: Tables, requests: DataFrame, clock: Clock) -> Change:
    """Record payment requests in seq order and report each project's balance after each one.

    A seq counts once however often it arrives. Equal requests under different
    seq are separate payments. Future dates and cancelled projects are accepted.
    """
    req = requests.dropDuplicates(["seq"])
    projects = t.project.select(F.col("id").alias("_pid"), "amount_total")
    labelled = (
        req.join(projects, F.col("project_id") == F.col("_pid"), "left")
        .withColumn(
            "error",
            first_error(
                ("missing_field", F.col("project_id").isNull() | F.col("amount").isNull()),
                ("bad_date", F.col("paid_date").isNotNull() & ~is_real_day("paid_date")),
                ("unknown_project", F.col("_pid").isNull()),
                ("zero_amount", F.col("amount") == 0),
            ),
        )
    )
    labelled = _settle(labelled)
    recorded = labelled.where(F.col("error").isNull()).select(
        "seq", "project_id", "amount", "amount_total", "note",
        F.coalesce(real_day("paid_date"), F.lit(clock.today)).alias("paid_date"),
    )
    recorded = _allocate(recorded, t.payment).withColumnRenamed("id", "payment_id")
    before = paid_per_project(t.payment).withColumnRenamed("amount_paid", "_opening")
    recorded = running_sum(recorded, ["project_id"], "seq", "amount", "_paid", opening=before).withColumn(
        "outstanding_after", F.col("amount_total") - F.col("_paid"))
    report = (
        labelled.select("seq", "error", "project_id", "amount")
        .join(recorded.select("seq", "payment_id", "paid_date", "outstanding_after"), "seq", "left")
        .select(
            "seq",
            F.when(F.col("error").isNull(), F.lit("recorded")).otherwise(F.lit("rejected")).alias("status"),
            "error", "payment_id", "project_id", "amount", "paid_date", "outstanding_after",
        )
    )
    new_rows = recorded.select(
        F.col("payment_id").alias("id"), "project_id", "amount", "paid_date", "note",
        F.lit(clock.now).alias("created_at"),
    )
    return Change(t.payment.unionByName(new_rows.select(*_columns(PAYMENT))), report, _rejects(labelled))


# Cross-check SQL (DuckDB) for the jobs above under the default clock
# (now 2026-08-21T18:30:00Z, today 2026-08-22). Unlike the jobs, these state
# the sequential meaning directly, with windows over each key's requests.

def _sql(text: str) -> str:
    from quire.functions.checks_sql import expand

    return expand(text)


_NOW = "TIMESTAMPTZ '2026-08-21 18:30:00+00'"

TASK_ADD_ERRORS_SQL = _sql("""
SELECT seq, CASE
         WHEN NOT LISTED(title) OR title IS NULL THEN 'missing_title'
         WHEN BLANK(title) THEN 'blank_title'
         WHEN LISTED(status) AND (status IS NULL OR status NOT IN ('todo', 'doing', 'done')) THEN 'bad_status'
         WHEN LISTED(due_date) AND due_date IS NOT NULL AND NOT REALDAY(due_date) THEN 'bad_date'
       END AS error
  FROM task_change WHERE op = 'add'
""")

CLIENT_ADD_SQL = _sql(f"""
WITH adds AS (
  SELECT *, CASE WHEN NOT LISTED(name) OR BLANK(name) THEN 'missing_name' END AS error
    FROM client_request WHERE op = 'add'),
ok AS (
  SELECT *, COALESCE((SELECT MAX(id) FROM client), 0) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
    FROM adds WHERE error IS NULL)
SELECT a.seq, CASE WHEN a.error IS NULL THEN 'added' ELSE 'rejected' END AS status, a.error,
       ok.new_id::BIGINT AS id,
       CASE WHEN LISTED(ok.name) THEN ok.name END AS name,
       CASE WHEN LISTED(ok.phone) THEN ok.phone END AS phone,
       CASE WHEN LISTED(ok.telegram) THEN ok.telegram END AS telegram,
       CASE WHEN LISTED(ok.zalo) THEN ok.zalo END AS zalo,
       CASE WHEN LISTED(ok.facebook) THEN ok.facebook END AS facebook,
       CASE WHEN LISTED(ok.note) THEN ok.note END AS note,
       CASE WHEN a.error IS NULL THEN {_NOW} END AS created_at
  FROM adds a LEFT JOIN ok ON ok.seq = a.seq
""")

CLIENT_UPDATE_SQL = _sql("""
WITH u AS (
  SELECT *, CASE
           WHEN LISTED(name) AND BLANK(name) THEN 'blank_name'
           WHEN len(set_fields) = 0 THEN 'empty_patch'
           WHEN id IS NULL OR id NOT IN (SELECT id FROM client) THEN 'unknown_client'
         END AS error
    FROM client_request WHERE op = 'update'),
f AS (
  SELECT id,
         arg_max({'v': name}, seq) FILTER (WHERE LISTED(name)) AS f_name,
         arg_max({'v': phone}, seq) FILTER (WHERE LISTED(phone)) AS f_phone,
         arg_max({'v': note}, seq) FILTER (WHERE LISTED(note)) AS f_note,
         arg_max({'v': telegram}, seq) FILTER (WHERE LISTED(telegram)) AS f_telegram,
         arg_max({'v': zalo}, seq) FILTER (WHERE LISTED(zalo)) AS f_zalo,
         arg_max({'v': facebook}, seq) FILTER (WHERE LISTED(facebook)) AS f_facebook
    FROM u WHERE error IS NULL GROUP BY id)
SELECT c.id,
       CASE WHEN f.f_name IS NULL THEN c.name ELSE f.f_name.v END AS name,
       CASE WHEN f.f_phone IS NULL THEN c.phone ELSE f.f_phone.v END AS phone,
       CASE WHEN f.f_note IS NULL THEN c.note ELSE f.f_note.v END AS note,
       c.created_at,
       CASE WHEN f.f_telegram IS NULL THEN c.telegram ELSE f.f_telegram.v END AS telegram,
       CASE WHEN f.f_zalo IS NULL THEN c.zalo ELSE f.f_zalo.v END AS zalo,
       CASE WHEN f.f_facebook IS NULL THEN c.facebook ELSE f.f_facebook.v END AS facebook
  FROM client c JOIN f ON f.id = c.id
""")

PROJECT_ADD_SQL = _sql(f"""
WITH adds AS (
  SELECT *, CASE
           WHEN NOT LISTED(name) OR BLANK(name) THEN 'missing_name'
           WHEN LISTED(amount_total) AND amount_total < 0 THEN 'negative_price'
           WHEN client_id IS NULL OR client_id NOT IN (SELECT id FROM client) THEN 'unknown_client'
           WHEN LISTED(repos) AND len(list_distinct(repos)) < len(repos) THEN 'duplicate_url'
         END AS error
    FROM project_change WHERE op = 'add'),
ok AS (
  SELECT *, COALESCE((SELECT MAX(id) FROM project), 0) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
    FROM adds WHERE error IS NULL)
SELECT a.seq, CASE WHEN a.error IS NULL THEN 'added' ELSE 'rejected' END AS status, a.error,
       ok.new_id::BIGINT AS id, ok.client_id, ok.name,
       CASE WHEN a.error IS NULL THEN 'active' END AS project_status,
       CASE WHEN a.error IS NULL THEN COALESCE(CASE WHEN LISTED(ok.amount_total) THEN ok.amount_total END, 0) END
         AS amount_total,
       CASE WHEN LISTED(ok.description) THEN ok.description END AS description,
       CASE WHEN LISTED(ok.note) THEN ok.note END AS note,
       CASE WHEN LISTED(ok.repos) THEN ok.repos END AS repos,
       CASE WHEN a.error IS NULL THEN {_NOW} END AS created_at
  FROM adds a LEFT JOIN ok ON ok.seq = a.seq
""")


def _project_update_sql() -> str:
    from quire.functions.repos_sql import DECODED_REPOS

    return _sql("""
WITH u AS (
  SELECT *, CASE
           WHEN LISTED(name) AND BLANK(name) THEN 'missing_name'
           WHEN LISTED(status) AND status IS NOT NULL
                AND status NOT IN ('active', 'paused', 'done', 'cancelled') THEN 'bad_status'
           WHEN LISTED(amount_total) AND amount_total < 0 THEN 'negative_price'
           WHEN LISTED(repos) AND len(list_distinct(repos)) < len(repos) THEN 'duplicate_url'
           WHEN len(set_fields) = 0 THEN 'empty_patch'
           WHEN id IS NULL OR id NOT IN (SELECT id FROM project) THEN 'unknown_project'
         END AS error
    FROM project_change WHERE op = 'update'),
f AS (
  SELECT id,
         arg_max({'v': name}, seq) FILTER (WHERE LISTED(name)) AS f_name,
         arg_max({'v': status}, seq) FILTER (WHERE LISTED(status) AND status IS NOT NULL) AS f_status,
         arg_max({'v': amount_total}, seq) FILTER (WHERE LISTED(amount_total) AND amount_total IS NOT NULL)
           AS f_amount_total,
         arg_max({'v': description}, seq) FILTER (WHERE LISTED(description)) AS f_description,
         arg_max({'v': note}, seq) FILTER (WHERE LISTED(note)) AS f_note,
         arg_max({'v': repos}, seq) FILTER (WHERE LISTED(repos) AND repos IS NOT NULL) AS f_repos
    FROM u WHERE error IS NULL GROUP BY id),
dec AS (DECODED)
SELECT p.id, p.client_id,
       CASE WHEN f.f_name IS NULL THEN p.name ELSE f.f_name.v END AS name,
       CASE WHEN f.f_status IS NULL THEN p.status ELSE f.f_status.v END AS status,
       CASE WHEN f.f_amount_total IS NULL THEN p.amount_total ELSE f.f_amount_total.v END AS amount_total,
       CASE WHEN f.f_note IS NULL THEN p.note ELSE f.f_note.v END AS note,
       p.created_at,
       CASE WHEN f.f_description IS NULL THEN p.description ELSE f.f_description.v END AS description,
       CASE WHEN f.f_repos IS NOT NULL THEN f.f_repos.v WHEN p.repos IS NULL THEN NULL ELSE dec.repos END AS repos
  FROM project p JOIN f ON f.id = p.id JOIN dec ON dec.id = p.id
""").replace("DECODED", DECODED_REPOS)


PROJECT_UPDATE_SQL = _project_update_sql()

TASK_ADD_SQL = _sql(f"""
WITH adds AS (
  SELECT *, CASE
           WHEN NOT LISTED(title) OR title IS NULL THEN 'missing_title'
           WHEN BLANK(title) THEN 'blank_title'
           WHEN LISTED(status) AND (status IS NULL OR status NOT IN ('todo', 'doing', 'done')) THEN 'bad_status'
           WHEN LISTED(due_date) AND due_date IS NOT NULL AND NOT REALDAY(due_date) THEN 'bad_date'
           WHEN LISTED(project_id) AND project_id IS NOT NULL
                AND project_id NOT IN (SELECT id FROM project) THEN 'unknown_project'
         END AS error
    FROM task_change WHERE op = 'add'),
ok AS (
  SELECT *, COALESCE((SELECT MAX(id) FROM task), 0) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
    FROM adds WHERE error IS NULL)
SELECT a.seq, CASE WHEN a.error IS NULL THEN 'added' ELSE 'rejected' END AS status_code, a.error,
       ok.new_id::BIGINT AS id,
       CASE WHEN LISTED(ok.project_id) THEN ok.project_id END AS project_id,
       ok.title,
       CASE WHEN a.error IS NULL THEN COALESCE(CASE WHEN LISTED(ok.status) THEN ok.status END, 'todo') END AS status,
       CASE WHEN LISTED(ok.due_date) THEN TRY_CAST(ok.due_date AS DATE) END AS due_date,
       CASE WHEN LISTED(ok.note) THEN ok.note END AS note,
       CASE WHEN a.error IS NULL THEN {_NOW} END AS created_at,
       CAST(NULL AS TIMESTAMPTZ) AS done_at
  FROM adds a LEFT JOIN ok ON ok.seq = a.seq
""")

_TASK_FIELDS_FOLD = """
         arg_max({'v': title}, seq) FILTER (WHERE op = 'update' AND LISTED(title)) AS f_title,
         arg_max({'v': TRY_CAST(due_date AS DATE)}, seq) FILTER (WHERE op = 'update' AND LISTED(due_date)) AS f_due,
         arg_max({'v': note}, seq) FILTER (WHERE op = 'update' AND LISTED(note)) AS f_note,
         arg_max({'v': project_id}, seq) FILTER (WHERE op = 'update' AND LISTED(project_id)) AS f_project"""

_TASK_PATCHED = """
       CASE WHEN f.f_project IS NULL THEN t.project_id ELSE f.f_project.v END AS project_id,
       CASE WHEN f.f_title IS NULL THEN t.title ELSE f.f_title.v END AS title,"""

_TASK_TAIL = """
       CASE WHEN f.f_due IS NULL THEN t.due_date ELSE f.f_due.v END AS due_date,
       CASE WHEN f.f_note IS NULL THEN t.note ELSE f.f_note.v END AS note,
       t.created_at,"""

TASK_UPDATE_SQL = _sql(f"""
WITH u AS (
  SELECT *, CASE
           WHEN LISTED(title) AND BLANK(title) THEN 'blank_title'
           WHEN LISTED(status) AND (status IS NULL OR status NOT IN ('todo', 'doing', 'done')) THEN 'bad_status'
           WHEN LISTED(due_date) AND due_date IS NOT NULL AND NOT REALDAY(due_date) THEN 'bad_date'
           WHEN LISTED(project_id) AND project_id IS NOT NULL
                AND project_id NOT IN (SELECT id FROM project) THEN 'unknown_project'
           WHEN len(set_fields) = 0 THEN 'empty_patch'
           WHEN id IS NULL OR id NOT IN (SELECT id FROM task) THEN 'unknown_task'
         END AS error
    FROM task_change WHERE op = 'update'),
f AS (
  SELECT id, {_TASK_FIELDS_FOLD},
         arg_max(status, seq) FILTER (WHERE LISTED(status)) AS f_status
    FROM u WHERE error IS NULL GROUP BY id)
SELECT t.id, {_TASK_PATCHED}
       COALESCE(f.f_status, t.status) AS status, {_TASK_TAIL}
       CASE WHEN f.f_status IS NULL THEN t.done_at WHEN f.f_status = 'done' THEN {_NOW} END AS done_at
  FROM task t JOIN f ON f.id = t.id
""")

TASK_DONE_SQL = f"""
SELECT t.id, t.project_id, t.title, 'done' AS status, t.due_date, t.note, t.created_at,
       CASE WHEN t.status = 'done' THEN t.done_at ELSE {_NOW} END AS done_at
  FROM task t WHERE t.id IN (SELECT id FROM task_change WHERE op = 'done')
"""

# Replaying the log one request at a time: each finish looks at the status the
# previous status change left (or the stored one).
TASK_LOG_REPLAY_SQL = _sql(f"""
WITH ev AS (
  SELECT tc.* FROM task_change tc
   WHERE tc.id IN (SELECT id FROM task)
     AND (tc.op = 'done'
          OR (tc.op = 'update' AND len(tc.set_fields) > 0
              AND NOT (LISTED(title) AND BLANK(title))
              AND NOT (LISTED(status) AND (status IS NULL OR status NOT IN ('todo', 'doing', 'done')))
              AND NOT (LISTED(due_date) AND due_date IS NOT NULL AND NOT REALDAY(due_date))))),
st AS (
  SELECT id, seq, op, "at", CASE WHEN op = 'done' THEN 'done' ELSE status END AS after
    FROM ev WHERE op = 'done' OR LISTED(status)),
st2 AS (
  SELECT st.*, COALESCE(LAG(after) OVER (PARTITION BY st.id ORDER BY seq), t.status) AS before
    FROM st JOIN task t ON t.id = st.id),
writes AS (
  SELECT id, seq, CASE WHEN after = 'done' THEN "at" END AS done_at
    FROM st2 WHERE op = 'update' OR before <> 'done'),
last_w AS (SELECT id, arg_max({{'v': done_at}}, seq) AS w FROM writes GROUP BY id),
last_s AS (SELECT id, arg_max(after, seq) AS status FROM st GROUP BY id),
f AS (SELECT id, {_TASK_FIELDS_FOLD} FROM ev GROUP BY id)
SELECT t.id, {_TASK_PATCHED}
       COALESCE(ls.status, t.status) AS status, {_TASK_TAIL}
       CASE WHEN lw.w IS NULL THEN t.done_at ELSE lw.w.v END AS done_at
  FROM task t JOIN f ON f.id = t.id LEFT JOIN last_s ls ON ls.id = t.id LEFT JOIN last_w lw ON lw.id = t.id
""")

PAYMENT_REQUESTS_APPLY_SQL = _sql("""
WITH r AS (SELECT DISTINCT ON (seq) * FROM payment_request ORDER BY seq),
l AS (
  SELECT r.*, p.amount_total, CASE
           WHEN r.project_id IS NULL OR r.amount IS NULL THEN 'missing_field'
           WHEN r.paid_date IS NOT NULL AND NOT REALDAY(r.paid_date) THEN 'bad_date'
           WHEN p.id IS NULL THEN 'unknown_project'
           WHEN r.amount = 0 THEN 'zero_amount'
         END AS error
    FROM r LEFT JOIN project p ON p.id = r.project_id),
ok AS (
  SELECT l.*, COALESCE((SELECT MAX(id) FROM payment), 0) + ROW_NUMBER() OVER (ORDER BY seq) AS payment_id,
         COALESCE(TRY_CAST(paid_date AS DATE), DATE '2026-08-22') AS day,
         SUM(amount) OVER (PARTITION BY project_id ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS batch_paid
    FROM l WHERE error IS NULL),
paid AS (SELECT project_id, SUM(amount) AS total FROM payment GROUP BY project_id)
SELECT l.seq, CASE WHEN l.error IS NULL THEN 'recorded' ELSE 'rejected' END AS status, l.error,
       ok.payment_id::BIGINT AS payment_id, l.project_id, l.amount, ok.day AS paid_date,
       (ok.amount_total - COALESCE(paid.total, 0) - ok.batch_paid)::BIGINT AS outstanding_after
  FROM l LEFT JOIN ok ON ok.seq = l.seq LEFT JOIN paid ON paid.project_id = ok.project_id
""")


def replay_changes(t: Tables, table: str, log: DataFrame) -> DataFrame:
    """State that applying a log of patches one at a time would leave, for any patchable table.

    Only patches (and, for tasks, finishes) of stored rows count; a patch that
    one-at-a-time application would refuse is skipped. Returns every stored row
    touched by an applied request, with all its columns after the log; project
    repos come out as a list.
    """
    if table == "task":
        return task_log_replay(t.task, log)
    updates = log.where(F.col("op") == "update")
    if table == "client":
        labelled = _label_client_updates(_known(updates, "id", t.client, "_exists"))
        return _fold_client_patches(t.client, labelled.where(F.col("error").isNull()))[1]
    if table == "project":
        labelled = _label_project_updates(_known(updates, "id", t.project, "_exists"))
        return _fold_project_patches(t.project, labelled.where(F.col("error").isNull()))[1]
    raise ValueError(f"no change log is known for table {table!r}")


# Per-request outcomes of the combined batches: adds as in the add jobs, then
# patches and finishes that may name a row added at a smaller seq.

CLIENT_BATCH_OUTCOMES_SQL = _sql("""
WITH adds AS (
  SELECT *, CASE WHEN NOT LISTED(name) OR BLANK(name) THEN 'missing_name' END AS error
    FROM client_request WHERE op = 'add'),
ok AS (
  SELECT seq, COALESCE((SELECT MAX(id) FROM client), 0) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
    FROM adds WHERE error IS NULL),
u AS (
  SELECT r.*, CASE
           WHEN LISTED(name) AND BLANK(name) THEN 'blank_name'
           WHEN len(set_fields) = 0 THEN 'empty_patch'
           WHEN NOT (COALESCE(r.id IN (SELECT id FROM client), false)
                     OR EXISTS (SELECT 1 FROM ok WHERE ok.new_id = r.id AND ok.seq < r.seq)) THEN 'unknown_client'
         END AS error
    FROM client_request r WHERE op = 'update')
SELECT a.seq, 'add' AS op, ok.new_id::BIGINT AS id,
       CASE WHEN a.error IS NULL THEN 'added' ELSE 'rejected' END AS status, a.error
  FROM adds a LEFT JOIN ok ON ok.seq = a.seq
UNION ALL
SELECT seq, op, id, CASE WHEN error IS NULL THEN 'updated' ELSE 'rejected' END, error FROM u
""")

PROJECT_BATCH_OUTCOMES_SQL = _sql("""
WITH adds AS (
  SELECT *, CASE
           WHEN NOT LISTED(name) OR BLANK(name) THEN 'missing_name'
           WHEN LISTED(amount_total) AND amount_total < 0 THEN 'negative_price'
           WHEN client_id IS NULL OR client_id NOT IN (SELECT id FROM client) THEN 'unknown_client'
           WHEN LISTED(repos) AND len(list_distinct(repos)) < len(repos) THEN 'duplicate_url'
         END AS error
    FROM project_change WHERE op = 'add'),
ok AS (
  SELECT seq, COALESCE((SELECT MAX(id) FROM project), 0) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
    FROM adds WHERE error IS NULL),
u AS (
  SELECT r.*, CASE
           WHEN LISTED(name) AND BLANK(name) THEN 'missing_name'
           WHEN LISTED(status) AND status IS NOT NULL
                AND status NOT IN ('active', 'paused', 'done', 'cancelled') THEN 'bad_status'
           WHEN LISTED(amount_total) AND amount_total < 0 THEN 'negative_price'
           WHEN LISTED(repos) AND len(list_distinct(repos)) < len(repos) THEN 'duplicate_url'
           WHEN len(set_fields) = 0 THEN 'empty_patch'
           WHEN NOT (COALESCE(r.id IN (SELECT id FROM project), false)
                     OR EXISTS (SELECT 1 FROM ok WHERE ok.new_id = r.id AND ok.seq < r.seq)) THEN 'unknown_project'
         END AS error
    FROM project_change r WHERE op = 'update')
SELECT a.seq, 'add' AS op, ok.new_id::BIGINT AS id,
       CASE WHEN a.error IS NULL THEN 'added' ELSE 'rejected' END AS status, a.error
  FROM adds a LEFT JOIN ok ON ok.seq = a.seq
UNION ALL
SELECT seq, op, id, CASE WHEN error IS NULL THEN 'updated' ELSE 'rejected' END, error FROM u
""")

TASK_BATCH_OUTCOMES_SQL = _sql("""
WITH adds AS (
  SELECT *, CASE
           WHEN NOT LISTED(title) OR title IS NULL THEN 'missing_title'
           WHEN BLANK(title) THEN 'blank_title'
           WHEN LISTED(status) AND (status IS NULL OR status NOT IN ('todo', 'doing', 'done')) THEN 'bad_status'
           WHEN LISTED(due_date) AND due_date IS NOT NULL AND NOT REALDAY(due_date) THEN 'bad_date'
           WHEN LISTED(project_id) AND project_id IS NOT NULL
                AND project_id NOT IN (SELECT id FROM project) THEN 'unknown_project'
         END AS error
    FROM task_change WHERE op = 'add'),
ok AS (
  SELECT seq, COALESCE((SELECT MAX(id) FROM task), 0) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
    FROM adds WHERE error IS NULL),
u AS (
  SELECT r.*, CASE
           WHEN op = 'update' AND LISTED(title) AND BLANK(title) THEN 'blank_title'
           WHEN op = 'update' AND LISTED(status)
                AND (status IS NULL OR status NOT IN ('todo', 'doing', 'done')) THEN 'bad_status'
           WHEN op = 'update' AND LISTED(due_date) AND due_date IS NOT NULL AND NOT REALDAY(due_date)
                THEN 'bad_date'
           WHEN op = 'update' AND LISTED(project_id) AND project_id IS NOT NULL
                AND project_id NOT IN (SELECT id FROM project) THEN 'unknown_project'
           WHEN op = 'update' AND len(set_fields) = 0 THEN 'empty_patch'
           WHEN NOT (COALESCE(r.id IN (SELECT id FROM task), false)
                     OR EXISTS (SELECT 1 FROM ok WHERE ok.new_id = r.id AND ok.seq < r.seq)) THEN 'unknown_task'
         END AS error
    FROM task_change r WHERE op IN ('update', 'done'))
SELECT a.seq, 'add' AS op, ok.new_id::BIGINT AS id,
       CASE WHEN a.error IS NULL THEN 'added' ELSE 'rejected' END AS status, a.error
  FROM adds a LEFT JOIN ok ON ok.seq = a.seq
UNION ALL
SELECT seq, op, id, CASE WHEN error IS NULL THEN 'applied' ELSE 'rejected' END, error FROM u
""")
