"""Removing rows from large tables by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not among the ids (first column of ``ids``); null ids stay.

    The ids are stored first, so Spark knows their size and shuffles the texts only if they are many.
    """
    path = fresh_dir(docs.sparkSession, "removed-ids")
    ids.select(F.col(ids.columns[0]).alias("_removed")).distinct().write.parquet(path)
    removed = docs.sparkSession.read.parquet(path)
    return docs.join(removed, docs[key] == removed["_removed"], "left_anti")
