"""When projects were settled, and what a search finds, against plain Python."""

import os
import random
from collections import defaultdict
from datetime import date, timedelta, timezone
from zoneinfo import ZoneInfo

from quire.operators.search import SEARCHED, book_search, folded
from quire.operators.settlement import project_settlement
from quire.sources.tables import load_tables
from small_book import CLIENTS, LOADED, PROJECTS, book


def settlement_of(t):
    paid = defaultdict(list)
    for x in t.payment.collect():
        paid[x.project_id].append((x.paid_date, x.amount))
    out = set()
    for p in t.project.collect():
        if p.status == "cancelled" or p.amount_total <= 0:
            continue
        days = sorted({d for d, _ in paid[p.id]})
        covered = [sum(a for d, a in paid[p.id] if d <= day) >= p.amount_total for day in days]
        settled = None
        for day, enough in zip(reversed(days), reversed(covered)):
            if not enough:
                break
            settled = day
        created = p.created_at.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("Asia/Ho_Chi_Minh")).date()
        out.add((p.id, p.client_id, min((d for d, a in paid[p.id] if a > 0), default=None), settled,
                 settled and (settled - created).days, p.amount_total - sum(a for _, a in paid[p.id])))
    return out


def test_settlement(spark):
    rng = random.Random(6)
    payments = [(i, rng.randint(1, 4), rng.choice([-3, -1, 1, 2, 4]) * 1_000_000, date(2026, 1, 1) + timedelta(rng.randrange(40)), None, LOADED)
                for i in range(1, 120)]
    for rows in (payments, payments[:25], []):
        t = book(spark, payments=rows)
        found = project_settlement(t).collect()
        assert set(map(tuple, found)) == settlement_of(t)
        assert all((x.outstanding > 0) == (x.settled_on is None) for x in found)


def test_search_folds_what_was_typed(spark, data_dir):
    assert folded("  THANH  Toán Đồng ") == folded("thanh toán đồng") == "thanh toan dong"
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    owner = {p.id: p.client_id for p in t.project.collect()}
    wanted = set()
    for name, columns in SEARCHED.items():
        for row in t.get(name).collect():
            client = {"client": lambda: row.id, "project": lambda: row.client_id}.get(name, lambda: owner.get(row.project_id))()
            wanted |= {(name, row.id, c, row[c], client) for c in columns if row[c] is not None and "thanh toan" in folded(row[c])}
    found = [tuple(x) for x in book_search(t, "Thanh  TOÁN").collect()]
    assert set(found) == wanted and len(found) == len(wanted) > 10
    one = next(iter(wanted))[-1]
    assert {x.id for x in book_search(t, "thanh toan", one).collect()} == {x[1] for x in wanted if x[-1] == one}


def test_search_takes_signs_as_they_are(spark):
    t = book(spark, clients=[(9, "100% _đ_", None, " ", LOADED, None, None, None), *CLIENTS], projects=PROJECTS)
    assert [(x.id, x.column_name) for x in book_search(t, "0% _D").collect()] == [(9, "name")]
    assert book_search(t, " ́ ").count() == 0
