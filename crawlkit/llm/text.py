"""Column expressions and storage steps shared by the corpus operators.

All expressions here are built-in Spark functions. Texts are handled whole; a null text
has no words and counts as an empty text.
"""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.sources.store import work_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The white space characters of ASCII: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
_NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WHITE = r"[\x20\x09-\x0D]+"
#: Spark's setting that drops a query's shuffle files when the query ends, not when the driver next collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that ``stored`` wrote in this process.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def _pieces(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def terms(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and any character beyond ASCII."""
    return _pieces(ascii_lower(text), _NOT_ALPHANUMERIC)


def tokens(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return _pieces(text, _WHITE)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row.

    The optimizer may copy an expression into every place that uses it, also into a
    function that runs for each array element; binding it as a lambda argument stops that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, *partitions: str) -> DataFrame:
    """``df`` written as a new Parquet table in the shared work folder, and read back.

    This ends the lineage: a lost executor costs its running tasks, not the steps before.
    So the shuffle files of the step are dropped as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partitions) if partitions else df.write
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        writer.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Removes the files of a table that ``stored`` returned and no later step reads."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
