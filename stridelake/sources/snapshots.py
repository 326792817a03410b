"""Publishing several tables as one snapshot.

A sync writes activities, laps and the ledger. Readers must never see a
state where only some of them are new, and a failed run must not damage the
previous state. Each run therefore writes its data into a fresh folder
``<store>/snapshots/<id>/<table>`` and, only once all of it is written, a
``_PUBLISHED`` file that lists the folders each table consists of. Readers take the
newest snapshot that has one; a folder without it is an unfinished run and is ignored.

A table may go on using folders of earlier snapshots, so a small sync writes little:
rows are added in a folder of their own, and a table written by ``bucket`` has one
folder for each, of which only the changed ones are written anew.
:func:`clean` merges small folders and deletes what no kept snapshot needs. Paths
go through Hadoop's file system API, so a store on HDFS or an object store
works the same as a local one. One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_PUBLISHED"
#: Column by whose values a table is dealt into folders; it is part of their names, not of the data.
BUCKET = "bucket"
#: Folders with less data than this are merged.
SMALL_BYTES = 128 << 20

# Snapshot folders that this process wrote: only these does it ever delete from.
_written: set[str] = set()
# When this process first found a folder that no snapshot needs.
_unneeded: dict[str, float] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def new_snapshot_id() -> str:
    """Snapshot ids sort by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def stream_name(checkpoint: str) -> str:
    """A short name for the stream that resumes from ``checkpoint``."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:12]


def snapshot_path(store: str, snapshot_id: str) -> str:
    return f"{store.rstrip('/')}/snapshots/{snapshot_id}"


def _write(spark: SparkSession, folder: str, rows: DataFrame) -> list[str]:
    """Write ``rows`` below ``folder`` and return the folders that hold them, by ``bucket`` if there is such a column."""
    if BUCKET not in rows.columns:
        rows.write.mode("errorifexists").parquet(folder)
        return [folder]
    # Rebalanced, so that a bucket is few files, and a large one several of like size.
    rows.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
    return [f"{folder}/{name}" for name in _names(spark, folder) if name.startswith(f"{BUCKET}=")]


def _mark(spark: SparkSession, path: str, tables: dict[str, list[str]]) -> None:
    """Make ``tables`` the content of the snapshot at ``path``, in one step; a later list replaces an earlier one."""
    lists = sum(name.startswith(MARKER) for name in _names(spark, path))
    fs, draft = _fs(spark, f"{path}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(json.dumps(tables).encode())
    stream.close()
    if not fs.rename(draft, _fs(spark, f"{path}/{MARKER}-{lists:06d}")[1]):
        raise OSError(f"could not publish {path}")


def publish(
    spark: SparkSession, store: str, tables: dict[str, DataFrame], tag: str | None = None, kept: dict[str, list[str]] | None = None
) -> str:
    """Write ``tables`` as one new snapshot of ``store`` and mark it published; return its path.

    ``kept`` lists folders of earlier snapshots that remain part of a table. A table with
    a column ``bucket`` is written by it. Every attempt has a folder of its own, so what a crashed one left behind
    never stands in the way. ``tag`` names the work done, for :func:`is_published`.
    """
    path = snapshot_path(store, new_snapshot_id() + (f"-{tag}" if tag else ""))
    _written.add(path)
    kept = kept or {}
    _mark(spark, path, {name: kept.get(name, []) + _write(spark, f"{path}/{name}", df) for name, df in tables.items()})
    return path


def parts(spark: SparkSession, snapshot: str | None) -> dict[str, list[str]]:
    """The folders that each table of ``snapshot`` consists of."""
    if snapshot is None:
        return {}
    marker = max(name for name in _names(spark, snapshot) if name.startswith(MARKER))
    fs, path = _fs(spark, f"{snapshot}/{marker}")
    stream = fs.open(path)
    content = bytes(stream.readAllBytes())
    stream.close()
    return json.loads(content)


def read_parts(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    """The rows in ``folders``; without any, an empty table."""
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read(spark: SparkSession, snapshot: str | None, table: str, schema: T.StructType) -> DataFrame:
    """Table ``table`` of ``snapshot``; empty if there is no snapshot or it has no such table."""
    return read_parts(spark, parts(spark, snapshot).get(table, []), schema)


def in_buckets(folders: list[str], buckets: set[int]) -> tuple[list[str], list[str]]:
    """``folders`` of a bucketed table, split into those of ``buckets`` and the others."""
    numbers = {f: int(f.rpartition(f"{BUCKET}=")[2]) for f in folders}
    return [f for f in folders if numbers[f] in buckets], [f for f in folders if numbers[f] not in buckets]


def is_published(spark: SparkSession, store: str, tag: str) -> bool:
    """Whether a snapshot of ``store`` tagged ``tag`` was completely written."""
    names = _names(spark, f"{store.rstrip('/')}/snapshots")
    return any(name.endswith(f"-{tag}") and _is_marked(spark, snapshot_path(store, name)) for name in names)


def _is_marked(spark: SparkSession, path: str) -> bool:
    return any(name.startswith(MARKER) for name in _names(spark, path))


def latest(spark: SparkSession, store: str) -> str | None:
    """Path of the newest published snapshot of ``store``, or None when there is none."""
    names = reversed(_names(spark, f"{store.rstrip('/')}/snapshots"))
    return next((path for name in names if _is_marked(spark, path := snapshot_path(store, name))), None)


def published(spark: SparkSession, store: str) -> list[str]:
    """Paths of all completely written snapshots, oldest first."""
    paths = [snapshot_path(store, name) for name in _names(spark, f"{store.rstrip('/')}/snapshots")]
    return [path for path in paths if _is_marked(spark, path)]


def _merge_small(spark: SparkSession, contents: dict[str, dict[str, list[str]]]) -> None:
    """Merge the small folders that all of the snapshots in ``contents`` share, table by table."""
    newest = max(contents)
    for table in contents[newest]:
        shared = [f for f in contents[newest][table] if f"/{BUCKET}=" not in f and all(f in c.get(table, []) for c in contents.values())]
        small = [f for f in shared if _fs(spark, f)[0].getContentSummary(_fs(spark, f)[1]).getLength() < SMALL_BYTES]
        if len(small) < 2:
            continue
        folder = f"{newest}/{table}-{uuid.uuid4().hex[:8]}"
        spark.read.parquet(*small).hint("rebalance").write.parquet(folder)
        for content in contents.values():
            content[table] = [folder, *[f for f in content[table] if f not in small]]
    for path, content in contents.items():
        if content != parts(spark, path):
            _mark(spark, path, content)


def clean(spark: SparkSession, store: str, keep: int = 3, grace_seconds: float = 0) -> list[str]:
    """Expire all but the newest ``keep`` snapshots, merge small folders and delete what nobody needs.

    Kept snapshots read as before, also while this runs: merged folders take the place of small ones
    before those go. Data that a running reader may still use is deleted by a later call, once it has been
    unneeded for ``grace_seconds``. Only what this process wrote is expired or deleted;
    the paths of older snapshots of other runs are returned, for the store's owner to judge.
    """
    if keep < 1:
        raise ValueError("the newest snapshot must be kept")
    found = published(spark, store)
    contents = {path: parts(spark, path) for path in found}
    expired = [path for path in found[:-keep] if path in _written]
    used = {f for content in contents.values() for folders in content.values() for f in folders}
    staying = {path: content for path, content in contents.items() if path not in expired}
    newest = {path: staying[path] for path in found[-keep:]}
    if newest and set(newest) <= _written:
        _merge_small(spark, newest)
    for path in expired:
        for name in _names(spark, path):
            if name.startswith(MARKER):
                fs, marker = _fs(spark, f"{path}/{name}")
                fs.delete(marker, False)
    needed = {f for content in staying.values() for folders in content.values() for f in folders}
    now = time.monotonic()
    for folder in used - needed:
        _unneeded.setdefault(folder, now)
    for folder, since in list(_unneeded.items()):
        if now - since >= grace_seconds and any(folder.startswith(f"{path}/") for path in _written):
            fs, path = _fs(spark, folder)
            fs.delete(path, True)
            del _unneeded[folder]
    return [path for path in found[:-keep] if path not in expired]
