"""Intermediate results kept on the shared checkpoint folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tillflow.session import checkpoint_root

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later stages read the finished files, so a lost executor costs only the
    tasks that were running on it, and several readers share one computation.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, but dealt into buckets of ``key``: joins on it move the
    rows of the other side only, however often the table is joined."""
    spark, unique = df.sparkSession, f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    path = f"{checkpoint_root(spark).rstrip('/')}/{unique}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(unique)
    table = spark.read.table(unique)
    _folders[table], _names[table] = path, unique
    return table


def discard(*tables: DataFrame) -> None:
    """Remove what ``stored`` or ``stored_by`` wrote for ``tables``.

    Nothing that still has to be computed may read them.
    """
    for table in tables:
        if table in _names:
            table.sparkSession.sql(f"DROP TABLE {_names.pop(table)}")
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
