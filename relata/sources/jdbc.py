"""Relational databases as sources and sinks, read in parallel key ranges.

A database table is read as ``num_partitions`` concurrent range queries on a numeric
key, with the range bounds fetched first by a one-row ``MIN``/``MAX`` query that the
database answers; filters and column selections on the result are pushed into each
range query. Writes go out in batches from every partition; they are not atomic
across partitions, so a failed append can leave part of the rows written -- write to
a staging table and swap it in when that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``key``."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=props,
    )


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10_000,
               max_connections: int | None = None) -> None:
    """Write ``df`` to ``table`` (``append`` or ``overwrite``), at most ``max_connections`` at once."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    out = df.coalesce(max_connections) if max_connections else df
    out.write.jdbc(url, table, mode=mode, properties={"batchsize": str(batch_size), **(properties or {})})
