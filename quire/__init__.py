"""quire: a freelancer's book of clients, projects, tasks and payments, computed with Spark.

Receivables from an append-only payment ledger, monthly reports, due-date
agendas, filtered listings, validated bulk changes, streaming balances, data
migrations, read-only ad-hoc SQL and exports, as DataFrame, Spark SQL and
Structured Streaming jobs.
"""

from quire.functions.clock import DEFAULT_CLOCK, Clock
from quire.sources.tables import Tables, load_tables

__all__ = ["Clock", "DEFAULT_CLOCK", "Tables", "load_tables"]
