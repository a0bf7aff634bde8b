"""Where the library writes: warehouse tables and checkpoints.

All durable intermediate data goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh temporary
folder; on a cluster a missing setting is an error, because executors cannot share a
machine-local folder.
"""

from __future__ import annotations

import json
import tempfile
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint`` as well."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared folder (not created until written)."""
    return f"{shared_dir(spark).rstrip('/')}/starmart-{label}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Writes a result that several later steps read to the shared folder and reads it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in the folder ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return [f.getPath().getName() for f in found]


def listing(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the file ``path`` or of the files in that folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return "\n".join(sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in found))


#: Property of the named tables that stand for a store's tables.
REGISTERED = "starmart.registered"
#: Small numbered files that say in which folder each table lies. The newest counts.
VERSIONS = "_versions"
#: Folders that this run wrote, with the time at which another took their place, if one did.
_WRITTEN: dict[str, float | None] = {}
#: Threads of this process queue here first, because a local file system looks and creates in two steps.
_QUEUES: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


def constrained(df: DataFrame, name: str) -> DataFrame:
    """``df`` in the declared columns and types of the table ``name``. Like an insert into a database, a
    job fails at a null, at a value that does not fit its type and at a text over its declared length."""
    limits = {column: limit for table, column, limit in S.VARCHAR_LIMITS if table == name}

    def checked(field: T.StructField):
        value = F.col(field.name).cast(field.dataType)
        wrong = lambda what: F.raise_error(F.lit(f"{name}.{field.name}: {what}")).cast(field.dataType)
        held = F.when(value.isNull(), wrong("null, or not of the declared type"))
        if field.name in limits:
            held = held.when(F.char_length(value) > limits[field.name], wrong(f"over {limits[field.name]} characters"))
        return held.otherwise(value).alias(field.name)

    return df.select(*[checked(f) for f in S.WAREHOUSE_SCHEMAS[name].fields])


class TableStore:
    """Parquet tables under one root folder.

    Every version of a table has a folder of its own, and one small file names the present folders of all
    tables. ``switch`` puts a new such file in place, so several tables change at the same moment or,
    if a job stops before, not at all. ``write`` replaces a table (optionally partitioned and sorted
    inside files so that Parquet statistics skip data), ``append`` adds rows, and ``read`` returns the
    table with its declared schema when the library declares one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _file(self, path: str):
        """The file system of ``path`` and the path, as objects of the cluster's storage library."""
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def _present(self) -> tuple[int, dict[str, str]]:
        """The newest version file's number and content. One that is still being written does not count."""
        files, folder = self._file(VERSIONS)
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        for name in sorted((n for n in names if n.isdigit()), reverse=True):
            stream = files.open(self._file(f"{VERSIONS}/{name}")[1])
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text.endswith("}"):
                return int(name), json.loads(text)
        return 0, {}

    def _create(self, path: str, text: str) -> bool:
        """Writes a small file unless there is one already, and says whether it did."""
        files, target = self._file(path)
        try:
            stream = files.create(target, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in str(error.java_exception):
                return False
            raise
        stream.write(text.encode())
        stream.close()
        return True

    @contextmanager
    def exclusive(self, what: str, wait_seconds: float = 7200) -> Iterator[None]:
        """Lets one job at a time do ``what``, also among several applications. The others wait for a file
        that only one of them can create. A lost application leaves that file behind; after
        ``wait_seconds`` the error names it, to be deleted by hand."""
        path = f"_locks/{what}"
        with _QUEUES[f"{self.root}/{path}"]:
            until = time.time() + wait_seconds
            while not self._create(path, ""):
                if time.time() > until:
                    raise TimeoutError(f"another job holds {self.root}/{path}, or was lost while it did")
                time.sleep(0.5)
            try:
                yield
            finally:
                files, target = self._file(path)
                files.delete(target, False)

    def path(self, name: str) -> str:
        return f"{self.root}/{self._present()[1].get(name, name)}"

    def stage(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = (), options: Mapping[str, str] = MappingProxyType({})
    ) -> str:
        """Writes a new version of a table beside the present one and returns its folder for ``switch``."""
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        _WRITTEN[f"{self.root}/{folder}"] = None
        self._save(df, folder, partition_by, sort_by, options)
        return folder

    def _save(self, df: DataFrame, folder: str, partition_by: tuple[str, ...], sort_by: tuple[str, ...], options: Mapping[str, str]) -> None:
        writer = (df.sortWithinPartitions(*sort_by) if sort_by else df).write.mode("append").options(**options)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.root}/{folder}")

    def switch(self, folders: Mapping[str, str]) -> None:
        """Makes finished folders (relative to the root) the present versions of their tables, all at once.
        Version numbers are taken by creating a file that must not exist, so of two jobs that switch
        at the same time the later one starts from what the earlier one left."""
        while True:
            number, before = self._present()
            if self._create(f"{VERSIONS}/{number + 1:012d}", json.dumps(before | dict(folders))):
                break
            time.sleep(0.1)
        for name in folders:
            old = f"{self.root}/{before.get(name, name)}"
            if old in _WRITTEN:
                _WRITTEN[old] = time.time()
            self.spark.catalog.refreshByPath(self.path(name))

    def remove_replaced(self, after_seconds: float = 86_400) -> list[str]:
        """Deletes table versions that this run wrote and replaced at least so long ago, and returns them.
        Versions of other runs stay; what the newest version file does not name can be deleted by hand."""
        due = [p for p, t in _WRITTEN.items() if p.startswith(f"{self.root}/") and t is not None and t <= time.time() - after_seconds]
        for path in due:
            files, target = self._file(path[len(self.root) + 1 :])
            files.delete(target, True)
            del _WRITTEN[path]
        return due

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()) -> None:
        """Replaces a table once its new version is complete."""
        self.switch({name: self.stage(name, df, partition_by, sort_by)})

    def register(self, database: str, names: tuple[str, ...]) -> None:
        """Makes tables readable by name, as ``database.name``. A name that another store registered now
        means this store's table; one that was created otherwise is left alone and raises an error."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name in names:
            table, path = f"`{database}`.`{name}`", self.path(name).replace("'", "\\'")
            if not self.spark.catalog.tableExists(f"{database}.{name}"):
                self.spark.sql(f"CREATE TABLE {table} USING parquet TBLPROPERTIES ('{REGISTERED}' = 'true') LOCATION '{path}'")
            elif REGISTERED not in {r[0] for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}:
                raise ValueError(f"{table} exists and was not registered by a warehouse")
            else:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(f"{database}.{name}")

    def append(self, name: str, df: DataFrame, sort_by: tuple[str, ...] = ()) -> None:
        """Adds rows. Those of a declared table must meet its ``constrained`` columns, else none is added."""
        rows = constrained(df, name) if name in S.WAREHOUSE_SCHEMAS else df
        self._save(rows, self._present()[1].get(name, name), (), sort_by, {})

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = S.WAREHOUSE_SCHEMAS.get(name if not name.startswith("clean_staging") else "clean_staging")
        if schema is not None:
            df = reader.parquet(self.path(name))
            return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return reader.parquet(self.path(name))
