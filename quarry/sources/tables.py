"""Table sources: resolve a table by its qualified name.

A source is a qualifier, ``project.dataset``, under which table names live.
It can be a Spark catalog namespace or a folder holding one Parquet dataset
per table.  Either way the table comes back as a lazy ``DataFrame``, so
filters and column choices reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


# The folder whose tables are registered as views, per session.
_REGISTERED: dict[int, tuple[str, tuple[str, ...]]] = {}


class UnknownTableError(LookupError):
    """The source holds no table of that name."""


@dataclass
class FolderSource:
    """Tables stored as ``<root>/<table>.parquet`` datasets.

    ``qualifiers`` lists the ``project.dataset`` names this folder serves;
    an empty tuple accepts any qualifier.
    """

    root: str
    qualifiers: tuple[str, ...] = ()
    _names: tuple[str, ...] | None = field(default=None, repr=False)

    def table_names(self, spark: SparkSession) -> tuple[str, ...]:
        """Names of the tables in the folder, from a listing of its entries."""
        if self._names is None:
            jvm = spark._jvm
            path = jvm.org.apache.hadoop.fs.Path(self.root)
            fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
            names = []
            for st in fs.listStatus(path):
                n = st.getPath().getName()
                if n.endswith(".parquet"):
                    names.append(n[: -len(".parquet")])
            self._names = tuple(sorted(names))
        return self._names

    def has_table(self, spark: SparkSession, name: str) -> bool:
        return name in self.table_names(spark)

    def table(self, spark: SparkSession, name: str, project: str | None = None, dataset: str | None = None) -> DataFrame:
        """The table ``name``, optionally checked against its qualifier."""
        if project is not None and self.qualifiers and f"{project}.{dataset}" not in self.qualifiers:
            raise UnknownTableError(f"{project}.{dataset} is not served by {self.root}")
        if not self.has_table(spark, name):
            raise UnknownTableError(f"no table {name!r} in {self.root}")
        return spark.read.parquet(f"{self.root}/{name}.parquet")

    def register_views(self, spark: SparkSession) -> None:
        """Make every table callable by name from SQL (subqueries in select lists)."""
        names = self.table_names(spark)
        if _REGISTERED.get(id(spark)) == (self.root, names) and all(spark.catalog.tableExists(n) for n in names):
            return
        for n in names:
            spark.read.parquet(f"{self.root}/{n}.parquet").createOrReplaceTempView(n)
        _REGISTERED[id(spark)] = (self.root, names)


@dataclass
class CatalogSource:
    """Tables of a Spark catalog namespace, ``<catalog>.<namespace>.<table>``."""

    namespace: str

    def has_table(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(f"{self.namespace}.{name}")

    def table_names(self, spark: SparkSession) -> tuple[str, ...]:
        return tuple(t.name for t in spark.catalog.listTables(self.namespace))

    def table(self, spark: SparkSession, name: str, project: str | None = None, dataset: str | None = None) -> DataFrame:
        if not self.has_table(spark, name):
            raise UnknownTableError(f"no table {name!r} in {self.namespace}")
        return spark.table(f"{self.namespace}.{name}")

    def register_views(self, spark: SparkSession) -> None:
        spark.catalog.setCurrentDatabase(self.namespace.split(".")[-1])


def scan_table(spark: SparkSession, source, project: str, dataset: str, name: str) -> DataFrame:
    """Resolve ``project.dataset.name`` through ``source`` and return it unchanged."""
    return source.table(spark, name, project, dataset)
