"""Tables that live on between loads.

A store is a folder with one subfolder for each raw table.  A table is cut into
partitions by a hash of ``subject_id``.  Every load writes its rows into a new
version folder and then a new list of the folders that make up each partition, so
a load rewrites only the partitions of its subjects, and readers see all of a load
or nothing of it:

    <store>/<table>/parts/v=.../partition=7/*.parquet
    <store>/<table>/current/v=.../            (partition, version)

One load at a time may write to a table.  Nothing is ever deleted; versions that
no list names any more can go once no reader uses them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .sinks import latest_version, new_version

PARTITIONS = 256
#: Appends to a partition until the next one writes it anew as a whole.
MOST_APPENDS = 30


class StoredTable:
    """One table of a store; ``versions`` lists the folders of each partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, listed: str | None):
        self.spark, self.folder, self.schema, self.partitions = spark, folder, schema, PARTITIONS
        self.versions: dict[int, list[str]] = defaultdict(list)
        # As many rows as there are partitions times appends.
        for row in spark.read.parquet(listed).orderBy("position").collect() if listed else []:
            self.partitions = row.partitions
            if row.version:
                self.versions[row.partition].append(row.version)

    @classmethod
    def find(cls, spark: SparkSession, store: str, table: str, schema: StructType) -> StoredTable | None:
        """The table as its last load left it, or nothing if the store has none."""
        folder = f"{store.rstrip('/')}/{table}"
        listed = latest_version(spark, f"{folder}/current")
        return cls(spark, folder, schema, listed) if listed else None

    @classmethod
    def create(cls, store: str, table: str, rows: DataFrame, partitions: int = PARTITIONS) -> StoredTable:
        """Start a table with some rows."""
        out = cls(rows.sparkSession, f"{store.rstrip('/')}/{table}", rows.schema, None)
        out.partitions = partitions
        out._publish(out._write(rows))
        return out

    def _partition(self) -> Column:
        return F.pmod(F.xxhash64("subject_id"), F.lit(self.partitions)).cast("int")

    def touched(self, subjects: DataFrame) -> set[int]:
        """Partitions that hold rows of the ``subjects``."""
        return {row[0] for row in subjects.select(self._partition()).distinct().collect()}

    def read(self, partitions: set[int] | None = None) -> DataFrame:
        """All current rows, or those of some partitions."""
        paths = [f"{self.folder}/parts/{version}/partition={p}" for p, versions in self.versions.items()
                 if partitions is None or p in partitions for version in versions]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Write rows into a new version, and return it for each partition that got any."""
        version = new_version()
        path = f"{self.folder}/parts/{version}"
        # A large subject's partition is written by several tasks.
        rows.withColumn("partition", self._partition()).hint("rebalance", "partition").write.partitionBy("partition").parquet(path)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        names = [s.getPath().getName() for s in hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop)]
        return {int(name.partition("=")[2]): version for name in names if name.startswith("partition=")}

    def _publish(self, added: dict[int, str], replaced: set[int] = frozenset()) -> None:
        for p in replaced:
            self.versions.pop(p, None)
        for p, version in added.items():
            self.versions[p].append(version)
        rows = [(p, i, version, self.partitions) for p, versions in self.versions.items() for i, version in enumerate(versions)]
        listed = self.spark.createDataFrame(rows or [(0, 0, None, self.partitions)], "partition int, position int, version string, partitions int")
        listed.coalesce(1).write.parquet(f"{self.folder}/current/{new_version()}")

    def rewrite(self, subjects: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the partitions of the ``subjects`` by what ``change`` makes of
        their rows, which may hold rows of those subjects only, besides the old ones."""
        touched = self.touched(subjects)
        if touched:
            self._publish(self._write(change(self.read(touched)).select(self.schema.names)), touched)
        return self.read()

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows; partitions made of many appends are written anew with them."""
        full = {p for p, versions in self.versions.items() if len(versions) >= MOST_APPENDS}
        self._publish(self._write(rows.select(self.schema.names).unionByName(self.read(full))), full)
        return self.read()
