"""Where the warehouse writes its tables.

Tables live under one shared folder. The folder is taken from the session:
``tiffin.warehouse.dir`` when set, else the cluster's ``spark.checkpoint.dir``.
Only a local-mode session without either gets a fresh temporary folder, so a
cluster job never writes to one machine's disk.

Writes are plain Parquet. ``replace_table`` replaces a table whole (a dimension, a mart,
a full fact build) at its one path, once all new rows are computed and stored. The folder
that it replaces stays beside it, with ``.replaced-`` in its name, until you clear it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "tiffin.warehouse.dir"

#: Largest table, in rows, that :func:`small_join_side` sends whole to every executor.
#: Its rows are a few short columns, so this stays well under a hundred megabytes.
MAX_BROADCAST_ROWS = 500_000


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints, read from the session."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir (or tiffin.warehouse.dir) to a folder shared by the cluster")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
            root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table or checkpoint named ``name``."""
    return f"{storage_root(spark)}/tiffin/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The one path of warehouse table ``name``; each folder of raw tables has its own warehouse."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/tiffin/warehouse-{source}/{name}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows, read back lazily.

    The rows are written once, into a folder beside the table; folders are then renamed. So a run
    that fails leaves the old table whole, and ``df`` may read the table that it replaces. A run
    stopped between the two renames leaves no table at ``path``, but both folders beside it.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    mark = uuid.uuid4().hex[:12]
    df.write.parquet(f"{path}.new-{mark}")
    if path_exists(spark, path):
        _rename(spark, path, f"{path}.replaced-{mark}")
    _rename(spark, f"{path}.new-{mark}", path)
    return spark.read.parquet(path)


def write_new(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate table at a fresh path and return the stored rows, read back lazily."""
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_join_side(df: DataFrame, name: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Store an aggregate and mark it for a broadcast join if it has at most ``max_rows`` rows.

    The large side of the join then isn't shuffled. Beyond that size Spark shuffles both sides.
    """
    stored = write_new(df, name)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def spread_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle rows by ``keys`` into as many partitions as the session sets for shuffles, and keep them all.

    Adaptive execution merges the partitions of a join until about one per core is left, so the
    sorts and hash tables of each task grow with the table. It leaves a given number as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None,
                merge_schema: bool = False) -> DataFrame | None:
    """Read a stored table, or return an empty frame of ``schema`` (or None) when it does not exist."""
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    if schema is None:
        return None
    return spark.createDataFrame([], schema)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _rename(spark: SparkSession, old: str, new: str) -> None:
    fs, source = _fs_path(spark, old)
    if not fs.rename(source, _fs_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def move_data_files(spark: SparkSession, source: str, target: str, name: str, numbered: bool = True) -> None:
    """Move the data files of folder ``source`` into folder ``target`` without copying them.

    For ``name`` ``orders.csv`` they become ``orders-0.csv`` and so on. A single file keeps ``name``
    itself with ``numbered=False``.
    """
    fs, folder = _fs_path(spark, target)
    fs.mkdirs(folder)
    stem, dot, ending = name.rpartition(".")
    files = data_files(spark, source)
    if len(files) > 1 and not numbered:
        raise ValueError(f"{source} holds {len(files)} files for the one name {name}")
    for i, (path, _) in enumerate(files):
        _rename(spark, path, f"{target.rstrip('/')}/{f'{stem}-{i}{dot}{ending}' if numbered else name}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text as the file ``path``, replacing an earlier one."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text that :func:`write_note` stored at ``path``, or None without such a file."""
    if not path_exists(spark, path):
        return None
    row = spark.read.text(path, wholetext=True).first()
    return row["value"] if row else ""


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of the data files at ``path``: the file itself, or a folder's files in name order.

    Names starting with ``_`` or ``.`` (commit markers, checksums) are skipped.
    """
    fs, hpath = _fs_path(spark, path)
    status = fs.getFileStatus(hpath)
    if status.isFile():
        return [(path, int(status.getLen()))]
    files = [f for f in fs.listStatus(hpath)
             if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    files.sort(key=lambda f: f.getPath().getName())
    return [(f.getPath().toString(), int(f.getLen())) for f in files]


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging output), through the Hadoop file system."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
