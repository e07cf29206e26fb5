"""Writing result tables to the shared work folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.session import work_path


def write_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    path: str | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Writes ``df`` as Parquet and returns the written table.

    ``arranged`` says that the rows of a partition already are in one task or a few.
    Without an explicit ``path`` the table goes to a new run folder under the
    session's shared work folder. An existing path is never overwritten: the
    write fails instead.
    Reading the written files back cuts the lineage: later steps, and a
    retried task after a lost executor, start from the table, not from the
    source scan.
    """
    spark = df.sparkSession
    target = path or work_path(spark, "tables", name, fresh=True)
    schema = df.schema
    if partition_by and not arranged:
        # Rows of a partition meet in one task, or in a few if there are many.
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(schema).parquet(target).select(*df.columns)
