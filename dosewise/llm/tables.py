"""Files that the corpus jobs keep in the cluster's shared folder, and columns that they only hand on."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dosewise.storage import new_table_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder for plain files, as a full address with its scheme."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(new_table_path(spark, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def filesystem(address: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``address`` and the path in it, for use inside tasks."""
    if address.startswith("file:/") and not address.startswith("file://"):
        address = "file://" + address[len("file:"):]
    return pafs.FileSystem.from_uri(address)


def unique_name(suffix: str) -> str:
    """A file name that no other attempt of the same task can use."""
    return f"{uuid.uuid4().hex}{suffix}"


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the ``used`` columns, and all but its text in the one column ``_rest``.

    A step that adds columns of its own then cannot clash with those of ``docs``,
    whatever their names. :func:`put_back` returns them.
    """
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_rest"))


def put_back(columns: list[str], **changed: Column) -> list[Column]:
    """The original ``columns`` from a table with ``text`` and ``_rest``; ``changed`` ones are replaced."""
    return [changed.get(c, F.col("text") if c == "text" else F.col("_rest").getField(c)).alias(c) for c in columns]


def with_columns(fields: list[StructField], new: str) -> StructType:
    """The schema of ``fields`` and the ``new`` columns, which are written as in SQL."""
    return StructType([*fields, *StructType.fromDDL(new).fields])
