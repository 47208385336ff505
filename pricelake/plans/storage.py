"""Year-partitioned Parquet targets, a single-writer lock, versioned snapshots
and catalog registration."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLOSE_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("close_date", T.DateType()),
        T.StructField("close_price", T.LongType()),
        T.StructField("p_year", T.IntegerType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("produced_at", T.TimestampNTZType()),
        T.StructField("etl_loading_ts", T.TimestampNTZType()),
        T.StructField("p_year", T.IntegerType()),
    ]
)
SNAPSHOT_SCHEMA = T.StructType([f for f in HISTORY_SCHEMA.fields if f.name != "p_year"])


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; an empty table with ``schema`` when the
    path does not exist yet (a destination that was never written)."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


#: Years whose files one task fills side by side; it sorts only the rows of further years.
OPEN_YEARS = 16
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def append_partitioned(df: DataFrame, path: str) -> None:
    """Append rows under ``p_year=`` folders; existing files are never rewritten.
    Rows are rebalanced by year first so each year gets evenly sized files.

    A task keeps a file open for each of its years. Spark would otherwise sort the task's rows by
    year, and rows that compress well are too many to be sorted in memory."""
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, OPEN_YEARS)
    try:
        df.hint("rebalance", "p_year").write.mode("append").partitionBy("p_year").parquet(path)
    finally:
        conf.set(_OPEN_FILES, before)


@contextlib.contextmanager
def single_writer(spark: SparkSession, target: str, run: str = ""):
    """Exclusive writer lock on a target table: a lock file created atomically
    next to the table; a second writer fails instead of racing the first. The file
    names the ``run`` that holds it, so a run that is retried after a crash takes
    its own lock over."""
    fs, lock = file_system(spark, target.rstrip("/") + ".lock")
    own = False
    if fs.exists(lock):
        if run and fs.getFileStatus(lock).getLen():
            held = fs.open(lock)
            own = held.readUTF() == run
            held.close()
        if not own:
            raise RuntimeError(f"another load is writing {target}")
    out = fs.create(lock, own)
    out.writeUTF(run)
    out.close()
    try:
        yield
    finally:
        fs.delete(lock, False)


def refresh_table(spark: SparkSession, table: str | None) -> None:
    """Discover partitions added by an append in a registered table."""
    if table and spark.catalog.tableExists(table):
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)


def register_partitioned(spark: SparkSession, name: str, path: str, schema: T.StructType, database: str | None = None) -> str:
    """Register an external Parquet table over ``path`` partitioned by
    ``p_year`` and discover its partitions. Returns the qualified name.

    A table that is registered there already is brought up to date. One at another path is an
    error, since a table can't move while readers use it; let ``committed.point_table`` name
    what is to be switched."""
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(qualified):
        fs, wanted = file_system(spark, path)
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
        _, held = file_system(spark, details.get("Location", ""))
        if fs.makeQualified(wanted) != fs.makeQualified(held):
            raise ValueError(f"{qualified} is registered at {held.toString()}")
        refresh_table(spark, qualified)
        return qualified
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {qualified} ({cols}) USING parquet PARTITIONED BY (p_year) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(qualified)
    return qualified


# --- versioned snapshot -------------------------------------------------------

VERSION_PREFIX = "v="
COVERS = "_covers-"


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in children(spark, root):
        if name.startswith(VERSION_PREFIX) and exists(spark, f"{root}/{name}/_SUCCESS"):
            with contextlib.suppress(ValueError):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current_snapshot_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete snapshot version, or None."""
    v = _versions(spark, root)
    return f"{root}/{VERSION_PREFIX}{v[-1]}" if v else None


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest complete version (empty before the first)."""
    path = current_snapshot_path(spark, root)
    if path is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def publish_snapshot(spark: SparkSession, rows: DataFrame, root: str, version: int) -> str:
    """Write ``rows`` as snapshot version ``version`` and make it current.

    A version is written into its own folder; it becomes visible only when
    Spark's commit leaves ``_SUCCESS`` there, so readers see either the old or
    the new version, never a mix. Publishing a version that is already complete
    (a retry) changes nothing. Older versions stay, for readers that still use them.
    """
    target = f"{root}/{VERSION_PREFIX}{version}"
    if not exists(spark, f"{target}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(target)
    return target


def covered_commit(spark: SparkSession, root: str) -> int | None:
    """The commit of the history that the current snapshot was made from."""
    current = current_snapshot_path(spark, root)
    marks = [name for name in children(spark, current) if name.startswith(COVERS)] if current else []
    return max((int(name[len(COVERS):]) for name in marks), default=None)


def mark_covered(spark: SparkSession, snapshot: str, commit: int) -> None:
    """Notes in a snapshot's folder which commit of the history it was made from."""
    fs, mark = file_system(spark, f"{snapshot}/{COVERS}{commit}")
    fs.createNewFile(mark)


def next_version(spark: SparkSession, root: str) -> int:
    v = _versions(spark, root)
    return (v[-1] + 1) if v else 1
