"""Versioned Parquet table store.

Parquet tables take no ``UPDATE``: every job writes the new state of a table as a new
version folder and never overwrites the version it reads. Versions are labelled by the
caller (for example by the snapshot time). Every write of a label is a new copy below it and
readers take the newest complete copy, so a job may read the very version it writes anew;
older copies stay until their owner removes them. Append-only tables (request log,
history, comments) are folders of batches, one sub-folder per batch id, with the same
replace-on-rerun rule. A small manifest records the order in which versions were written.

The store lives under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared by all executors.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("written_ns", T.LongType()),
])

_LABEL = re.compile(r"^[A-Za-z0-9_.=-]+$")


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a cluster
    session without it is refused, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="crawlkit-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_label(folder: str) -> str:
    """A short label for the source folder of a batch, so that batches of two sources stay apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


class TableStore:
    """Versions and batches of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession, *parts: str) -> "TableStore":
        """A store below the session's work folder."""
        root = "/".join([work_root(spark), "crawlkit", *parts])
        return cls(spark, root)

    def _label(self, label) -> str:
        text = str(label)
        if not _LABEL.match(text):
            raise ValueError(f"version and batch labels may hold only [A-Za-z0-9_.=-]: {text!r}")
        return text

    def version_path(self, name: str, version) -> str:
        return f"{self.root}/{name}/version={self._label(version)}"

    def write_version(self, df: DataFrame, name: str, version, record: bool = True) -> DataFrame:
        """Store ``df`` as version ``version`` of ``name`` and return the stored copy.

        ``record=False`` leaves the manifest alone, for callers that address versions
        by label themselves (such as per-batch stream state).
        """
        path = f"{self.version_path(name, version)}/{time.time_ns():020d}"
        df.write.parquet(path)
        if record:
            self._record(name, str(version))
        return self.spark.read.parquet(path)

    def read_version(self, name: str, version) -> DataFrame:
        return self.spark.read.parquet(self._newest_copy(self.version_path(name, version)))

    def _newest_copy(self, path: str) -> str:
        """The copy below ``path`` that was completed last."""
        done = self._complete(f"{path}/*")
        if not done:
            raise FileNotFoundError(f"no complete copy of {path}")
        return done[-1]

    def latest_version(self, name: str) -> str | None:
        """Label of the version of ``name`` written last, or None."""
        manifest = self._manifest()
        if manifest is None:
            return None
        row = (manifest.filter(F.col("name") == name)
               .orderBy(F.col("written_ns").desc()).select("version").first())
        return None if row is None else row[0]

    def batch_path(self, name: str, batch_id) -> str:
        return f"{self.root}/{name}/batch={self._label(batch_id)}"

    def write_batch(self, df: DataFrame, name: str, batch_id) -> None:
        """Store one batch of an append-only table; a rerun replaces the batch for its readers."""
        df.write.parquet(f"{self.batch_path(name, batch_id)}/copy={time.time_ns():020d}")

    def _complete(self, pattern: str) -> list[str]:
        """Folders that match ``pattern`` and were written completely."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().getParent().toString() for status in found or [])

    def has_batches(self, name: str) -> bool:
        """True when the append-only table ``name`` has a batch."""
        return bool(self._complete(f"{self.root}/{name}/batch=*/copy=*"))

    def has_batch(self, name: str, batch_id) -> bool:
        """True when the append-only table ``name`` has this batch."""
        return bool(self._complete(f"{self.batch_path(name, batch_id)}/copy=*"))

    def read_batches(self, name: str, schema=None) -> DataFrame:
        """All batches of an append-only table, with the batch id as column ``batch``.

        Without a batch the table is empty, which needs a ``schema``.
        """
        newest = {path.rsplit("/", 1)[0]: path for path in self._complete(f"{self.root}/{name}/batch=*/copy=*")}
        reader = self.spark.read
        if schema is not None:
            schema = T.StructType([*schema.fields, T.StructField("batch", T.StringType()), T.StructField("copy", T.StringType())])
            if not newest:
                return self.spark.createDataFrame([], schema).drop("copy")
            reader = reader.schema(schema)
        return reader.option("basePath", f"{self.root}/{name}").parquet(*newest.values()).drop("copy")

    def _record(self, name: str, version: str) -> None:
        row = [(name, version, time.time_ns())]
        (self.spark.createDataFrame(row, _MANIFEST).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_manifest"))

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/_manifest")
        except Exception:
            return None
