"""Loading the book: one immutable value holding the four stored tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from quire.sources.schemas import BOOK_TABLES, SCHEMAS


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so instants read, compare and print as UTC.

    Local calendars are always derived explicitly from a Clock's zone, never
    from the session. Written instants use Parquet's UTC-adjusted microsecond
    timestamps, the same type the stored tables use, rather than legacy INT96. JSON
    objects may repeat a key, as stored repos text sometimes does.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a book folder under its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The four stored tables of a book."""

    client: DataFrame
    project: DataFrame
    task: DataFrame
    payment: DataFrame

    def get(self, name: str) -> DataFrame:
        if name not in BOOK_TABLES:
            raise ValueError(f"unknown table {name!r}; expected one of {BOOK_TABLES}")
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        self.get(name)
        return replace(self, **{name: df})

    def items(self):
        return [(name, self.get(name)) for name in BOOK_TABLES]


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(*(read_table(spark, root, name) for name in BOOK_TABLES))
