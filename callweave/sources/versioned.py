"""A running table to which batches are merged, with a ledger of merged batches.

Without a transactional table format, each merge writes a fresh version folder ``<root>/v=<n>``
and only then records the batch in the ledger ``<root>/ledger``.  Readers use the versions that
its latest entry names, so a merge that dies half-way leaves no trace: its version folder is
simply written again by the retry.  A batch already in the ledger is never merged twice.

A version has the rows of its batch only; readers fold those of one key into one.  Every
``versions_read`` merges, the version written has the whole table and readers begin there.

The ledger holds one row per merged batch (a month, say), so reading it on
the driver is bounded by the number of batches, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callweave.sources.tables import read_if_written

# ``first``: the version where a reader begins; null means at ``version``, which has everything.
LEDGER_SCHEMA = StructType([StructField("batch", StringType()), StructField("version", LongType()),
                            StructField("first", LongType())])
VERSIONS_READ = 12


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 fold: Callable[[DataFrame], DataFrame], versions_read: int = VERSIONS_READ):
        """``fold`` combines the rows of each key.  It may be applied again to what it returned."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fold = fold
        self.versions_read = versions_read

    def _ledger(self) -> list[tuple[str, int, int]]:
        rows = read_if_written(self.spark, f"{self.root}/ledger", LEDGER_SCHEMA).collect()
        return [(r["batch"], r["version"], r["version"] if r["first"] is None else r["first"]) for r in rows]

    def merged_batches(self) -> set[str]:
        return {batch for batch, _, _ in self._ledger()}

    def _rows(self, first: int, last: int) -> DataFrame:
        """The rows of these versions, not yet folded."""
        if last == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.root}/v={version}" for version in range(first, last + 1)])

    def read(self) -> DataFrame:
        _, last, first = max(self._ledger(), key=lambda entry: entry[1], default=("", 0, 0))
        return self.fold(self._rows(first, last))

    def merge(self, batch: str, rows: DataFrame) -> bool:
        """Add the ``rows`` of ``batch`` once.

        Returns False (and changes nothing) if the batch was merged before.
        """
        ledger = self._ledger()
        if batch in {merged for merged, _, _ in ledger}:
            return False
        _, last, first = max(ledger, key=lambda entry: entry[1], default=("", 0, 1))
        version, new = last + 1, rows.select(*self.schema.fieldNames())
        if version - first >= self.versions_read:
            new, first = self.fold(self._rows(first, last).unionByName(new)), version
        new.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        entry = self.spark.createDataFrame([(batch, version, first)], LEDGER_SCHEMA)
        entry.write.mode("append").parquet(f"{self.root}/ledger")
        return True


def months_in(df: DataFrame) -> list[str]:
    """The distinct months of a table, sorted (one row per month)."""
    return sorted(r["month"] for r in df.select("month").distinct().collect())


def as_of_month(df: DataFrame, month: str) -> DataFrame:
    return df.where(F.col("month") == F.lit(month))
