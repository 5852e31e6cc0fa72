"""Reading the tables a health run checks, and the shared work folder.

Tables are Parquet datasets named ``<table>.parquet`` inside a data folder, or
catalog tables. Reads are lazy: filters and column selections of later checks
reach the Parquet scan, so a check that needs two columns reads two columns.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablehealth.sources.schemas import DECLARED_SCHEMAS, declared_schema
from tablehealth.spec import SchemaMismatchError


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def _shape(dtype: T.DataType) -> str:
    """Type text without nullability, for comparing schemas."""
    return dtype.simpleString()


def check_schema(actual: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise unless ``actual`` has exactly the expected names, order and types."""
    got = [(f.name, _shape(f.dataType)) for f in actual.fields]
    want = [(f.name, _shape(f.dataType)) for f in expected.fields]
    if got == want:
        return
    missing = [n for n, _ in want if n not in dict(got)]
    extra = [n for n, _ in got if n not in dict(want)]
    differing = [
        f"{n}: {dict(got)[n]} instead of {t}" for n, t in want if n in dict(got) and dict(got)[n] != t
    ]
    raise SchemaMismatchError(
        f"{what} does not match its declared schema; missing={missing} "
        f"unexpected={extra} differing={differing}"
    )


def scan_table(spark: SparkSession, data_dir: str, table: str, declared: bool = True) -> DataFrame:
    """Read ``table`` from ``data_dir`` with every column, unchanged.

    With ``declared`` (the default for tables that have a declared schema),
    the stored schema must equal the declared one; anything else raises
    ``SchemaMismatchError`` rather than being cast.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    if declared and table in DECLARED_SCHEMAS:
        check_schema(df.schema, declared_schema(table), f"table {table!r}")
    return df


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view of the session catalog, all columns."""
    return spark.table(name)


def _fs_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jpath, fs = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    jpath, fs = _fs_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` has committed (left its marker)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


#: What an unfinished Spark write leaves beside its ``_temporary`` folder.
_UNFINISHED = re.compile(r"_temporary|\.spark-staging-.*|\.?part-.*|\._SUCCESS\.crc|[^=/]+=.*")


def replaceable(spark: SparkSession, path: str) -> str:
    """``path``, after checking that a write may replace it: it does not exist,
    is empty, holds a committed Spark output, or only what a stopped Spark
    write left. Replacing an output so never removes what other programs made."""
    jpath, fs = _fs_path(spark, path)
    if not fs.exists(jpath) or committed(spark, path):
        return path
    names = [entry.getPath().getName() for entry in fs.listStatus(jpath)]
    stopped = any(n == "_temporary" or n.startswith(".spark-staging-") for n in names)
    if names and not (stopped and all(_UNFINISHED.fullmatch(n) for n in names)):
        raise FileExistsError(f"{path} exists and is not a table written by Spark; not replacing it")
    return path


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """The sub-folders of ``path`` (none when it does not exist)."""
    jpath, fs = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().toString() for st in fs.listStatus(jpath) if st.isDirectory()]


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run made itself."""
    jpath, fs = _fs_path(spark, path)
    fs.delete(jpath, True)


def table_exists(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Whether ``table`` exists in ``data_dir`` (or, failing that, in the catalog)."""
    if path_exists(spark, table_path(data_dir, table)):
        return True
    return bool(spark.catalog.tableExists(table))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local session without one gets a fresh temporary folder;
    on a cluster the setting is required, because a folder local to one
    machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablehealth-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, inside the shared folder."""
    return os.path.join(shared_dir(spark), "tablehealth-runs", job, uuid.uuid4().hex)


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The folder a job works in: the caller's, where a later call with the same
    folder resumes or replaces the earlier one, or else a new one."""
    return out_dir or new_run_dir(spark, job)
