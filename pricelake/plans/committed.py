"""Tables whose loads count as a whole, and SQL names that follow them.

A load writes its rows, partitioned by year, to a folder of its own below ``data``. They count
from the moment when the load's entry stands in the log: the newest file below ``log`` lists the
folders of all loads that count. So readers see all of a load or nothing of it, wherever the load
died. A load that is repeated under its name adds nothing once it counts, and writes all its rows
anew, to a new folder, until then.

A stored Parquet table can be taken in as it is, without a copy. Replaced and abandoned folders
stay for readers that still use them; the log tells which ones they are.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.plans.storage import append_partitioned, children, file_system


@dataclass(frozen=True)
class Commit:
    """The loads that count since commit ``number``, oldest first, with their folders."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)


def newest_commit(spark: SparkSession, root: str) -> Commit:
    numbers = [int(name) for name in children(spark, f"{root}/log") if name.isdigit()]
    return read_commit(spark, root, max(numbers)) if numbers else Commit()


def read_commit(spark: SparkSession, root: str, number: int) -> Commit:
    """An earlier state of the table, for :func:`read_committed`."""
    fs, path = file_system(spark, f"{root}/log/{number:012}")
    source = fs.open(path)
    try:
        return Commit(number, json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")))
    finally:
        source.close()


def _commit(spark: SparkSession, root: str, last: Commit, folders: dict[str, str]) -> Commit:
    """Makes ``folders`` the loads that count. The entry is written under another name first,
    so nobody reads half of it."""
    new = Commit(last.number + 1, folders)
    fs, draft = file_system(spark, f"{root}/log/_{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(folders).encode()))
    out.close()
    _, entry = file_system(spark, f"{root}/log/{new.number:012}")
    if fs.exists(entry) or not fs.rename(draft, entry):
        raise RuntimeError(f"another load has changed {root}")
    return new


def _write(rows: DataFrame, root: str) -> str:
    folder = f"{root}/data/load=run-{uuid.uuid4().hex}"
    if "p_year" in rows.columns:
        append_partitioned(rows, folder)
    else:
        rows.write.parquet(folder)
    return folder


def append_load(spark: SparkSession, root: str, rows: DataFrame, load: str) -> Commit:
    """Adds ``rows`` as ``load``, or nothing if that load counts already. One writer at a time:
    hold the table's lock (``single_writer``)."""
    last = newest_commit(spark, root)
    return last if load in last.folders else _commit(spark, root, last, {**last.folders, load: _write(rows, root)})


def adopt_table(spark: SparkSession, root: str, path: str, load: str = "stored") -> Commit:
    """Lets the rows of the Parquet table at ``path`` count as a load. They stay where they are."""
    last = newest_commit(spark, root)
    return last if load in last.folders else _commit(spark, root, last, {**last.folders, load: path})


def replace_loads(spark: SparkSession, root: str, rows: DataFrame, load: str) -> Commit:
    """Lets ``rows`` stand for all loads so far, from one moment to the next."""
    last = newest_commit(spark, root)
    return last if load in last.folders else _commit(spark, root, last, {load: _write(rows, root)})


def remove_rows(spark: SparkSession, root: str, schema: T.StructType, unwanted: Column, load: str) -> Commit:
    """Takes the rows that fit ``unwanted`` out of the table, from one moment to the next.

    Only loads that hold such rows are written anew, as ``load``; the others keep their files.
    Repeating the removal under another name finds nothing and changes nothing."""
    last = newest_commit(spark, root)
    if load in last.folders:
        return last
    touched = [name for name in last.folders if not read_committed(spark, root, schema, [name], last).where(unwanted).isEmpty()]
    if not touched:
        return last
    kept = read_committed(spark, root, schema, touched, last).where(~F.coalesce(unwanted, F.lit(False)))
    folders = {name: path for name, path in last.folders.items() if name not in touched}
    return _commit(spark, root, last, {**folders, load: _write(kept, root)})


def _parts(root: str, commit: Commit, loads: list[str] | None) -> tuple[list[str], list[str]]:
    """Folders of the table's own, and of adopted tables."""
    folders = [path for name, path in commit.folders.items() if loads is None or name in loads]
    return [f for f in folders if f.startswith(f"{root}/data/")], [f for f in folders if not f.startswith(f"{root}/data/")]


def read_committed(
    spark: SparkSession, root: str, schema: T.StructType, loads: list[str] | None = None, commit: Commit | None = None
) -> DataFrame:
    """The rows of all loads that count, or of ``loads`` alone; empty before the first."""
    own, adopted = _parts(root, commit or newest_commit(spark, root), loads)
    names = schema.fieldNames()
    tables = [spark.read.schema(schema).parquet(path).select(*names) for path in adopted]
    if own:
        tables.append(spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*own).select(*names))
    rows = tables[0] if tables else spark.createDataFrame([], schema)
    for more in tables[1:]:
        rows = rows.unionByName(more)
    return rows


# --- SQL names ------------------------------------------------------------------


def point_table(spark: SparkSession, name: str, query: str) -> None:
    """Lets SQL table ``name`` show the result of ``query``. An existing one switches by a single
    change of the catalog, so its readers find the old rows or the new ones."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {name} AS {query}")


def show_committed(spark: SparkSession, name: str, root: str, schema: T.StructType) -> None:
    """Points SQL table ``name`` at the loads that count now."""
    own, adopted = _parts(root, newest_commit(spark, root), None)
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)
    queries = [f"SELECT {columns} FROM parquet.`{path}`" for path in adopted]
    if own and not read_committed(spark, root, schema).isEmpty():
        loads = ", ".join(f"'{path.rsplit('=', 1)[1]}'" for path in own)
        queries.append(f"SELECT {columns} FROM parquet.`{root}/data` WHERE load IN ({loads})")
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)
    point_table(spark, name, " UNION ALL ".join(queries) or f"SELECT {nothing} WHERE false")


def show_snapshot(spark: SparkSession, name: str, path: str) -> None:
    """Points SQL table ``name`` at a snapshot's folder."""
    point_table(spark, name, f"SELECT * FROM parquet.`{path}`")


def missing_rows(rows: DataFrame, stored: DataFrame, tasks: int) -> DataFrame:
    """``rows`` without those that ``stored`` holds already, each as often as it does.

    Both are dealt to ``tasks`` tasks before equal rows are counted. So the tasks that make ``rows``
    need no memory for counts that would hardly combine there, and none counts more than its share."""
    names = rows.columns
    both = rows.withColumn("__n", F.lit(1)).unionByName(stored.select(*names, F.lit(-1).alias("__n")))
    left = both.repartition(tasks, *names).groupBy(*names).agg(F.sum("__n").cast("int").alias("__n")).where("__n > 0")
    return left.withColumn("__n", F.explode(F.array_repeat(F.lit(1), F.col("__n")))).select(*names)

