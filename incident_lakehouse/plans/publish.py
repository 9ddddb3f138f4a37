"""Storing layer tables: Parquet folders registered in the session catalog.

A :class:`Warehouse` keeps each layer (``cyber_bronze``, ``cyber_silver``,
``cyber_gold``) as a folder of tables below one root on shared storage.  Every
write of a table makes a version of its own, a folder that counts once Spark has
written its ``_SUCCESS`` mark.  The table's name points at the newest complete
version, so a write that fails leaves the earlier one readable, by name and in a
new session.  A table may also be a row of additions, all of whose versions count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ..session import COMPRESSION, checkpoint_root

BRONZE = "cyber_bronze"
SILVER = "cyber_silver"
GOLD = "cyber_gold"

WAREHOUSE_SETTING = "spark.incident_lakehouse.warehouse"

#: Column of an addition's number, and the name of a version's folder.
VERSION = "version"


class Warehouse:
    #: Versions that this process has written, by table path.  Only these are ever removed.
    _written: dict[str, list[str]] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession) -> Warehouse:
        """The warehouse named by ``spark.incident_lakehouse.warehouse``.

        Without that setting, a folder below the session's shared checkpoint
        folder is used.
        """
        root = spark.conf.get(WAREHOUSE_SETTING, None)
        if not root:
            # The configured folder stays the same from session to session; Spark adds a new one below it each time.
            shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
            root = shared.rstrip("/") + "/incident_lakehouse_warehouse"
        return cls(spark, root)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def create_layer(self, layer: str) -> None:
        """Create the layer's catalog namespace if it is missing."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")

    def _folder(self, path: str):
        """A path as Hadoop sees it, with its file system."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, layer: str, table: str, complete: bool = True) -> list[int]:
        """Numbers of the stored versions, oldest first; with ``complete`` only those that were written to the end."""
        folder, files = self._folder(self.path(layer, table))
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        numbers = sorted(int(n.removeprefix(f"{VERSION}=")) for n in names if n.startswith(f"{VERSION}="))
        done = [n for n in numbers if complete and files.exists(self._folder(f"{self.version_path(layer, table, n)}/_SUCCESS")[0])]
        return done if complete else numbers

    def version_path(self, layer: str, table: str, number: int) -> str:
        return f"{self.path(layer, table)}/{VERSION}={number:06d}"

    def _write(self, df: DataFrame, layer: str, table: str, partition_by: list[str]) -> str:
        """Store a new version; its number is used by no earlier write, complete or not."""
        number = max(self.versions(layer, table, complete=False), default=0) + 1
        path = self.version_path(layer, table, number)
        df.write.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
        self._written.setdefault(self.path(layer, table), []).append(path)
        return path

    def _name(self, name: str, path: str, schema: StructType, partition_by: list[str]) -> None:
        """Point a table's name at a folder; without partitions the name is there all the time."""
        known = self.spark.catalog.tableExists(name)
        if known and not partition_by and self.spark.table(name).schema == schema:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
            return
        # The table is external: dropping its entry leaves all files alone.
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{path}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def publish(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table with ``df`` and return the stored table.

        Of the versions that this process wrote, the new one and the one before it
        are kept, so that readers of the latter can finish.
        """
        self.create_layer(layer)
        path = self._write(df, layer, table, partition_by or [])
        stored = self.spark.read.parquet(path)
        self._name(f"{layer}.{table}", path, stored.schema, partition_by or [])
        own = self._written[self.path(layer, table)]
        while len(own) > 2:
            folder, files = self._folder(own.pop(0))
            files.delete(folder, True)
        return stored

    def retire(self, layer: str) -> None:
        """Forget a layer and remove the versions in it that this process wrote."""
        self.spark.sql(f"DROP SCHEMA IF EXISTS {layer} CASCADE")  # its tables are external, so no file goes with them
        for path in [p for p in self._written if p.startswith(f"{self.root}/{layer}/")]:
            for version in self._written.pop(path):
                folder, files = self._folder(version)
                files.delete(folder, True)

    def add(self, df: DataFrame, layer: str, table: str) -> None:
        """Add rows to a table of additions: all of them or, if the write fails, none."""
        self._write(df, layer, table, [])
        self.name_additions(layer, table)

    def name_additions(self, layer: str, table: str) -> None:
        """Let the table's name stand for all additions that are stored here."""
        self.create_layer(layer)
        name, path = f"{layer}.{table}", self.path(layer, table)
        fields = [f for f in self.additions(layer, table).schema.fields if f.name != VERSION]
        if not self._stands_for(name, path) or self.spark.table(name).columns != [*[f.name for f in fields], VERSION]:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(f"CREATE TABLE {name} ({columns}, {VERSION} INT) USING parquet PARTITIONED BY ({VERSION}) LOCATION '{path}'")
        places = " ".join(f"PARTITION ({VERSION} = {n}) LOCATION '{self.version_path(layer, table, n)}'" for n in self.versions(layer, table))
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {places}")
        self.spark.catalog.refreshTable(name)

    def _stands_for(self, name: str, path: str) -> bool:
        """Whether a table of this name exists and lies in this folder."""
        if not self.spark.catalog.tableExists(name):
            return False
        place = self.spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()
        return place is not None and place.data_type.endswith(path)

    def additions(self, layer: str, table: str) -> DataFrame | None:
        """All rows of a table of additions, with the number of each one's ``version``; None if there is no such table yet."""
        paths = [self.version_path(layer, table, n) for n in self.versions(layer, table)]
        return self.spark.read.option("basePath", self.path(layer, table)).parquet(*paths) if paths else None

    def replace_parts(self, df: DataFrame, layer: str, table: str, part: str) -> None:
        """Store new contents for those parts of a table that ``df`` has rows of; all change at once, the others stay.

        ``part`` is a column of whole numbers with few distinct values.
        """
        self.create_layer(layer)
        self._write(df, layer, table, [part])
        fields = [f for f in df.schema.fields if f.name != part]
        now = f"{layer}.{table}_{self.versions(layer, table)[-1]:06d}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {now}")
        self.spark.sql(f"CREATE TABLE {now} ({columns}, `{part}` INT) USING parquet PARTITIONED BY (`{part}`) LOCATION '{self.path(layer, table)}'")
        places = " ".join(f"PARTITION (`{part}` = {n}) LOCATION '{path}'" for n, path in self.parts(layer, table, part).items())
        if places:
            self.spark.sql(f"ALTER TABLE {now} ADD {places}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT * FROM {now}")

    def parts(self, layer: str, table: str, part: str) -> dict[int, str]:
        """The folder of each part: that of the newest complete version which holds it."""
        found = {}
        for version in self.versions(layer, table):
            folder, files = self._folder(self.version_path(layer, table, version))
            names = [s.getPath().getName() for s in files.listStatus(folder)]
            found |= {int(n.split("=")[1]): f"{self.version_path(layer, table, version)}/{n}" for n in names if n.startswith(f"{part}=")}
        return found

    def open_table(self, layer: str, table: str, schema: StructType, partition: str) -> None:
        """Make a table of loads known by name, creating it empty from ``schema`` where it has no files yet.

        Each load is a partition of its own; loads that are already stored stay.
        """
        self.create_layer(layer)
        stored = StructType([*schema.fields, StructField(partition, StringType(), True)])
        if not self.versions(layer, table):
            self._write(self.spark.createDataFrame([], stored), layer, table, [partition])
        self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
        self._name(f"{layer}.{table}", self._newest(layer, table), stored, [partition])

    def write_load(self, df: DataFrame, layer: str, table: str, partition: str, load: str) -> None:
        """Store one load of an opened table; the same load written again replaces itself."""
        name = f"{layer}.{table}"
        df.write.mode("overwrite").parquet(f"{self._newest(layer, table)}/{partition}={load}", compression=COMPRESSION)
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (`{partition}` = '{load}')")
        self.spark.catalog.refreshTable(name)

    def _newest(self, layer: str, table: str) -> str:
        return self.version_path(layer, table, self.versions(layer, table)[-1])

    def read(self, layer: str, table: str) -> DataFrame | None:
        """The newest complete version of a table; None if there is none yet."""
        return self.spark.read.parquet(self._newest(layer, table)) if self.versions(layer, table) else None
