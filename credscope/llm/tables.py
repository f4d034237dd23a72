"""Intermediate tables in the folder that the session's executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from credscope.session import scratch_dir


def stored(df: DataFrame, options: dict[str, int] | None = None) -> DataFrame:
    """``df`` written to the shared scratch folder as Parquet, and read back.

    The rows are then fixed, whatever happens to executors, columns can be pruned, and
    joins know the table's true size. The files stay until that folder is cleaned. ``options`` are
    those of the Parquet writer.
    """
    path = scratch_dir(df.sparkSession, f"llm/{uuid4().hex}")
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
