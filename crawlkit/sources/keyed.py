"""Tables that change row by row, kept as change files and merged when they are read.

A version writes only the rows that it adds, changes or deletes. Reading one takes the last
full copy before it and puts the later changes on top, so every version stays readable.
Compaction writes a full copy of a version and changes no version's content.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.sources.store import TableStore

_PLACE = re.compile(r"/(full|change)/run=(\d+)/version=(-?\d+)$")


class KeyedTable:
    """The table ``name`` of ``store`` with the unique column ``key``; versions are integers."""

    def __init__(self, store: TableStore, name: str, key: str, schema: T.StructType):
        self.spark, self.root, self.key, self.schema = store.spark, f"{store.root}/{name}", key, schema
        self._complete = store._complete

    def _places(self) -> dict[tuple[str, int], str]:
        """The newest complete folder of each kind and version, without full copies that a later change made stale."""
        found = {}
        for run in self._complete(f"{self.root}/*/run=*"):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{run}/version=*")
            for status in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path):
                place = status.getPath().toString()
                kind, written, version = _PLACE.search(place).groups()
                found[kind, int(version)] = max(found.get((kind, int(version)), (0, "")), (int(written), place))
        return {(kind, v): place for (kind, v), (written, place) in found.items()
                if kind == "change" or all(written > w for (k, u), (w, _) in found.items() if k == "change" and u <= v)}

    def versions(self) -> list[int]:
        """All versions, oldest first."""
        return sorted({version for _, version in self._places()})

    def _write(self, rows: DataFrame, kind: str) -> None:
        columns = [f.name for f in self.schema.fields]
        rows.select(*columns, "_gone", "version").write.partitionBy("version").parquet(f"{self.root}/{kind}/run={time.time_ns():020d}")

    def start(self, rows: DataFrame, version: int) -> None:
        """Stores ``rows`` as the whole table in ``version``."""
        self._write(rows.withColumns({"_gone": F.lit(False), "version": F.lit(version).cast("long")}), "full")

    def change(self, changed: DataFrame, version: int | None = None) -> None:
        """Stores changed or new rows under ``version``, or each under its own ``version`` column.

        A row whose column ``_gone`` is true is deleted. A version written again is replaced.
        """
        if "_gone" not in changed.columns:
            changed = changed.withColumn("_gone", F.lit(False))
        self._write(changed if version is None else changed.withColumn("version", F.lit(version).cast("long")), "change")

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it was in ``version``, by default the last one; empty before the first."""
        places = {k: p for k, p in self._places().items() if version is None or k[1] <= version}
        full = max((v for kind, v in places if kind == "full"), default=None)
        stored = T.StructType([*self.schema.fields, T.StructField("_gone", T.BooleanType()), T.StructField("version", T.LongType())])
        columns = [f.name for f in self.schema.fields]

        def load(paths: list[str]) -> DataFrame:
            if not paths:
                return self.spark.createDataFrame([], stored)
            parts = [self.spark.read.schema(stored).option("basePath", run).parquet(*[p for p in paths if p.startswith(f"{run}/")])
                     for run in sorted({p.rsplit("/", 1)[0] for p in paths})]
            while len(parts) > 1:
                parts = [a.unionByName(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
            return parts[0]

        base = load([] if full is None else [places["full", full]])
        paths = [p for (kind, v), p in places.items() if kind == "change" and (full is None or v > full)]
        if not paths:
            return base.select(*columns)
        last = load(paths).groupBy(self.key).agg(F.max_by(F.struct("_gone", *[c for c in columns if c != self.key]), "version").alias("_r"))
        kept = last.filter("NOT _r._gone").select(*[F.col(c if c == self.key else f"_r.{c}").alias(c) for c in columns])
        return base.select(*columns).join(last.select(self.key), self.key, "left_anti").select(*columns).unionByName(kept)

    def compact(self, version: int | None = None) -> None:
        """Writes a full copy of ``version``, by default the last one, for faster reads of it and later ones."""
        if versions := self.versions():
            version = versions[-1] if version is None else version
            self.start(self.read(version), version)
