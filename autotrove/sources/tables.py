"""Writing result tables: atomic replacement, clustered layout and read-back.

A stored table (or a set of tables written together) lives under a root
folder as immutable versions::

    <root>/versions/<version>/<table>/part-*.parquet
    <root>/_commits/<number>

A version becomes visible only when its commit marker, which holds its name,
is written after every table of the version.  Markers are numbered when they
are made, so the last commit is the one that readers see, however long its run
took and whatever its clock says.  Readers resolve the newest marker, so they see either the previous complete set or the new one, never a
partial or mixed set.  A run stopped part way leaves an uncommitted version
folder that no reader looks at, and a restart simply writes a fresh version.
Creating a small new file is atomic on HDFS, cloud object stores and local
disks alike, which an in-place overwrite or a folder rename is not.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrove.operators.quality import require_unique, unique_key_check

COMMITS = "_commits"
VERSIONS = "versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version() -> str:
    """A name for a version's folder, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{version}/{table}"


class StaleBaseError(RuntimeError):
    """Another run committed while this one built on an earlier version."""


def _commit_names(spark: SparkSession, root: str) -> list[str]:
    fs, commits = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    return sorted(n for n in names if not n.startswith((".", "_")))


def last_commit(spark: SparkSession, root: str) -> int:
    """The number of the newest commit under ``root``; 0 before the first."""
    return max((int(n) for n in _commit_names(spark, root)), default=0)


def commit_version(spark: SparkSession, root: str, version: str, base: int | None = None) -> None:
    """Publish a fully written version as the newest one.

    With ``base``, the number of the commit that it was built on, a commit made
    since then raises :class:`StaleBaseError` and leaves the version unseen.
    """
    number = (last_commit(spark, root) if base is None else base) + 1
    while True:
        fs, marker = _fs(spark, f"{root.rstrip('/')}/{COMMITS}/{number:020d}")
        try:
            out = fs.create(marker, False)
            break
        except Py4JJavaError:
            if not fs.exists(marker):
                raise
            if base is not None:
                raise StaleBaseError(f"commit {number} under {root} was made by another run") from None
            number += 1
    out.write(version.encode())
    out.close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None before the first commit."""
    for name in reversed(_commit_names(spark, root)):
        fs, marker = _fs(spark, f"{root.rstrip('/')}/{COMMITS}/{name}")
        stream = fs.open(marker)
        version = bytes(stream.readAllBytes()).decode()
        stream.close()
        # A marker without a name is still being written, or its writer was lost.
        if version:
            return version
    return None


def staging_path(root: str, version: str) -> str:
    """Folder for the intermediate tables of the run that writes ``version``."""
    return f"{root.rstrip('/')}/staging/{version}"


def remove_staging(spark: SparkSession, root: str, version: str) -> None:
    """Delete the intermediate tables of the run that wrote ``version``, once it has committed."""
    fs, folder = _fs(spark, staging_path(root, version))
    fs.delete(folder, True)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, version, table))


def write_version(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]] | None = None,
    checks=None,
) -> str:
    """Write several tables as one version and commit them together.

    ``checks`` is an optional callable receiving ``{table: stored DataFrame}``
    after all writes; raising from it leaves the version uncommitted.
    """
    version = new_version()
    partition_by = partition_by or {}
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(version_path(root, version, name))
    if checks is not None:
        checks({name: spark.read.parquet(version_path(root, version, name)) for name in tables})
    commit_version(spark, root, version)
    return version


def materialize_table(spark: SparkSession, df: DataFrame, target: str, table: str = "data") -> DataFrame:
    """Replace the table stored under folder ``target`` atomically and read it back."""
    write_version(spark, target, {table: df})
    return read_current(spark, target, table)


def keyed_table(spark: SparkSession, df: DataFrame, target: str, table: str, keys: Sequence[str],
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table under folder ``target`` and read it back, unless a value of ``keys`` repeats:
    that raises an error, and readers keep the earlier version."""
    write_version(spark, target, {table: df}, partition_by={table: partition_by},
                  checks=lambda stored: require_unique(unique_key_check(stored[table], keys, table)))
    return read_current(spark, target, table).select(*df.columns)


def materialize_catalog_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace a named catalog table atomically: write a new version folder under
    ``root``, then repoint the table's location in one metastore update."""
    version = write_version(spark, root, {"data": df})
    location = version_path(root, version, "data")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.read.table(name)


def clustered_layout(df: DataFrame, split_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Lay rows out for selective reads: range-partition on the split and order keys
    (so each task writes few, non-overlapping files per split) and sort each
    partition; Parquet min/max statistics then let readers skip row groups."""
    keys = [*split_by, *order_by]
    return df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)


def clustered_write(spark: SparkSession, df: DataFrame, target: str, split_by: Sequence[str],
                    order_by: Sequence[str], table: str = "data") -> DataFrame:
    """Store ``df`` folder-split by ``split_by`` and sorted by ``order_by`` within splits,
    replacing any earlier version atomically; returns the stored table."""
    laid_out = clustered_layout(df, split_by, order_by)
    write_version(spark, target, {table: laid_out}, partition_by={table: list(split_by)})
    stored = read_current(spark, target, table)
    return stored.select(*df.columns)


# --- append-only tables written by streaming micro-batches -------------------------------
# Each micro-batch becomes one version named after its batch id.  A replay of
# a batch whose version is already committed is skipped, so a restarted
# stream neither loses nor repeats rows.

def _batch_prefix(batch_id: int) -> str:
    return f"{batch_id:020d}-"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions of all committed micro-batches, in batch order."""
    return _commit_names(spark, root)


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    prefix = _batch_prefix(batch_id)
    return any(v.startswith(prefix) for v in committed_versions(spark, root))


def batch_version(batch_id: int) -> str:
    """A version name for one attempt at a micro-batch; its tables are written under it before the commit."""
    return f"{_batch_prefix(batch_id)}{uuid.uuid4().hex[:12]}"


def commit_batch(spark: SparkSession, root: str, version: str) -> None:
    """Publish a micro-batch; a stream has one writer, so its markers are named after the version."""
    fs, marker = _fs(spark, f"{root.rstrip('/')}/{COMMITS}/{version}")
    fs.create(marker, False).close()


def read_appended(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Union of one table over every committed micro-batch (empty before the first)."""
    paths = [version_path(root, v, table) for v in committed_versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
