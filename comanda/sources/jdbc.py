"""Relational databases over JDBC: replacing tables and reading query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    replace: bool = True,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` into ``table`` of the database at ``url``.

    ``replace`` drops and recreates the target, as a full reload does.
    ``column_types`` (``"nome VARCHAR(512), ..."``) overrides the DDL types
    Spark would pick, e.g. for databases without an unbounded text type.
    Each partition writes over its own connection in batches.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite" if replace else "append").save()


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the result of ``query`` as a table, split over parallel readers.

    With a numeric ``partition_column`` and its bounds, Spark issues
    ``num_partitions`` range queries over separate connections; rows outside
    the bounds still land in the first or last range.  Times without a zone
    are read as ``TIMESTAMP_NTZ``.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) q")
        .option("preferTimestampNTZ", "true")
    )
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
