"""What the reports and listings return, worked out row by row in plain Python.

``Expected`` reads the tables of a book once. Its methods are named for the jobs and return
dicts; ``today`` is 2026-08-22, the local day of the default clock.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, timedelta, timezone
from functools import cached_property
from zoneinfo import ZoneInfo

TODAY = date(2026, 8, 22)
MONTH = "2026-08"
HANDLES = ("phone", "telegram", "zalo", "facebook")


def local_month(instant) -> str | None:
    if instant is None:
        return None
    return instant.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("Asia/Ho_Chi_Minh")).strftime("%Y-%m")


def strings_in(text) -> list[str]:
    """The strings of a JSON list; none for anything else."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return []
    return [x for x in value if isinstance(x, str)] if isinstance(value, list) else []


class Expected:
    def __init__(self, tables):
        for name, df in tables.items():
            setattr(self, name, [row.asDict() for row in df.collect()])
        self.clients = {c["id"]: c for c in self.client}
        self.projects = {p["id"]: p for p in self.project}

    @cached_property
    def paid(self):
        sums = {}
        for x in self.payment:
            sums[x["project_id"]] = sums.get(x["project_id"], 0) + x["amount"]
        return sums

    @cached_property
    def balances(self):
        """Per client what is still owed for projects that were not cancelled."""
        sums = defaultdict(int)
        for p in self.project:
            if p["status"] != "cancelled":
                sums[p["client_id"]] += p["amount_total"] - self.paid.get(p["id"], 0)
        return sums

    def names(self, project_id):
        project = self.projects.get(project_id, {})
        return {"project_name": project.get("name"), "client_name": self.clients.get(project.get("client_id"), {}).get("name")}

    def tasks(self, keep):
        return [{k: t[k] for k in ("id", "title", "status", "due_date", "note", "project_id")} | self.names(t["project_id"])
                for t in self.task if keep(t)]

    def due(self, first, last):
        return lambda t: t["status"] != "done" and t["due_date"] is not None and first <= t["due_date"] <= last

    def paid_per_project(self):
        return [{"project_id": p, "amount_paid": n} for p, n in self.paid.items()]

    def open_tasks_per_project(self):
        found = defaultdict(int)
        for t in self.task:
            if t["project_id"] is not None and t["status"] != "done":
                found[t["project_id"]] += 1
        return [{"project_id": p, "open_tasks": n} for p, n in found.items()]

    def client_list(self):
        owned = defaultdict(int)
        for p in self.project:
            owned[p["client_id"]] += 1
        return [{"id": i, "name": c["name"], "projects": owned[i], "outstanding": self.balances[i]}
                for i, c in self.clients.items()]

    def owed_by_client(self):
        return sorted(({"client_id": i, "client_name": c["name"], "outstanding": self.balances[i]}
                       | {h: c[h] for h in HANDLES} for i, c in self.clients.items() if self.balances[i] > 0),
                      key=lambda x: (-x["outstanding"], x["client_id"]))

    def clients_in_credit(self):
        return sorted(({"client_id": i, "credit": -self.balances[i]} for i in self.clients if self.balances[i] < 0),
                      key=lambda x: (-x["credit"], x["client_id"]))

    def outstanding_total(self):
        return [{"outstanding": sum(self.balances.values())}]

    def project_balance(self):
        open_tasks = {x["project_id"]: x["open_tasks"] for x in self.open_tasks_per_project()}
        return [{"id": i, "amount_paid": self.paid.get(i, 0), "outstanding": p["amount_total"] - self.paid.get(i, 0),
                 "open_tasks": open_tasks.get(i, 0), "client_name": self.clients[p["client_id"]]["name"]}
                for i, p in self.projects.items() if p["client_id"] in self.clients]

    def project_list(self):
        return sorted(({k: self.projects[x["id"]][k] for k in ("name", "status", "client_id", "amount_total")}
                       | x | {"repos": strings_in(self.projects[x["id"]]["repos"])} for x in self.project_balance()
                       if self.projects[x["id"]]["status"] == "active"), key=lambda x: x["id"])

    def money_summary(self):
        received = {k: sum(x["amount"] for x in self.payment if x["paid_date"].isoformat().startswith(start))
                    for k, start in (("received_this_month", MONTH), ("received_this_year", MONTH[:4]), ("received_all_time", ""))}
        return [received | {"payments_this_month": sum(x["paid_date"].isoformat().startswith(MONTH) for x in self.payment)}]

    def project_stats(self):
        status = [p["status"] for p in self.project]
        return [{"new_this_month": sum(local_month(p["created_at"]) == MONTH for p in self.project), "total": len(status)}
                | {s: status.count(s) for s in ("active", "paused", "done")}]

    def task_stats(self):
        status = [t["status"] for t in self.task]
        return [{"created_this_month": sum(local_month(t["created_at"]) == MONTH for t in self.task),
                 "finished_this_month": sum(local_month(t["done_at"]) == MONTH for t in self.task),
                 "open": len(status) - status.count("done"), "in_progress": status.count("doing"), "overdue": len(self.tasks_overdue())}]

    def task_context(self):
        return self.tasks(lambda t: True)

    def payment_context(self):
        return [{k: x[k] for k in ("id", "amount", "paid_date", "note", "project_id")} | self.names(x["project_id"])
                for x in self.payment if self.projects.get(x["project_id"], {}).get("client_id") in self.clients]

    def tasks_overdue(self):
        return sorted(self.tasks(self.due(date.min, TODAY - timedelta(1))), key=lambda t: (t["due_date"], t["id"]))

    def tasks_due_today(self):
        return sorted(self.tasks(self.due(TODAY, TODAY)), key=lambda t: t["id"])

    def tasks_in_progress(self):
        return sorted(self.tasks(lambda t: t["status"] == "doing"), key=lambda t: t["id"])

    def tasks_due_soon(self):
        return sorted(self.tasks(self.due(TODAY + timedelta(1), TODAY + timedelta(7))), key=lambda t: (t["due_date"], t["id"]))

    def task_list(self):
        return sorted(self.tasks(lambda t: t["status"] != "done"),
                      key=lambda t: (t["due_date"] or date.max, t["id"]))[:50]

    def payments_newest_first(self, client_id=None):
        found = [x for x in self.payment_context()
                 if client_id is None or self.projects[x["project_id"]]["client_id"] == client_id]
        return sorted(found, key=lambda x: (x["paid_date"], x["id"]), reverse=True)[:50]

    def payment_list(self):
        return self.payments_newest_first(client_id=1)

    def payment_page_total(self):
        return [{"total_shown": sum(x["amount"] for x in self.payments_newest_first()), "currency": "VND"}]

    def client_breakdown(self):
        received = defaultdict(int)
        for x in self.payment:
            if x["paid_date"].strftime("%Y-%m") == MONTH:
                received[self.projects.get(x["project_id"], {}).get("client_id")] += x["amount"]
        return sorted(({"client_id": i, "received_this_month": received[i], "outstanding": self.balances[i]}
                       for i in self.clients), key=lambda x: (-x["received_this_month"], -x["outstanding"], x["client_id"]))

    def recent_months(self):
        months = defaultdict(list)
        for x in self.payment:
            months[x["paid_date"].strftime("%Y-%m")].append(x["amount"])
        return [{"month": m, "received": sum(months[m]), "payments": len(months[m])} for m in sorted(months, reverse=True)[:6]]

    def daily_agenda(self):
        buckets = {"overdue": self.tasks_overdue(), "due_today": self.tasks_due_today(),
                   "in_progress": self.tasks_in_progress(), "due_soon": self.tasks_due_soon()}
        tasks = [{"bucket": b, "task_id": t["id"], "client_id": None, "outstanding": None} for b, ts in buckets.items() for t in ts]
        return tasks + [{"bucket": "owed", "task_id": None, "client_id": x["client_id"], "outstanding": x["outstanding"]}
                        for x in self.owed_by_client()]

    def monthly_overview(self):
        amounts = {k: [x["amount"] for x in self.payment if x["paid_date"].strftime("%Y-%m").startswith(k)]
                   for k in (MONTH, MONTH[:4], "")}
        status = [p["status"] for p in self.project]
        return [{
            "month": MONTH, "received_this_month": sum(amounts[MONTH]), "received_this_year": sum(amounts[MONTH[:4]]),
            "received_all_time": sum(amounts[""]), "payments_this_month": len(amounts[MONTH]),
            "outstanding": sum(self.balances.values()), "active": status.count("active"), "total": len(status),
            "new_this_month": sum(local_month(p["created_at"]) == MONTH for p in self.project),
            "finished_this_month": sum(local_month(t["done_at"]) == MONTH for t in self.task),
            "open": sum(t["status"] != "done" for t in self.task), "overdue": len(self.tasks_overdue())}]
