"""Cut a job into steps by writing intermediate tables to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from the written files, also after an executor is
    lost, and the planner knows the table's size when it picks a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
