"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from adherex.session import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replaced(df: DataFrame, name: str, earlier: str | None = None) -> tuple[DataFrame, str]:
    """Like ``stored``, but removes the table of an earlier call once the new one is written.

    ``earlier`` is the path that this function returned then.  Repeated rewriting so keeps two tables at most.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    if earlier in _written:
        old = spark._jvm.org.apache.hadoop.fs.Path(earlier)
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        _written.remove(earlier)
    _written.add(path)
    return spark.read.schema(df.schema).parquet(path), path


# Tables that this process wrote with ``replaced`` and may remove again.
_written: set[str] = set()
