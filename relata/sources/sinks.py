"""Writing job results to new locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as parquet at ``path``.

    The default refuses to overwrite, so a job never replaces the input it is reading.
    """
    df.write.mode(mode).parquet(path)


def write_outputs(spark: SparkSession, output_dir: str, frames: dict[str, DataFrame]) -> dict[str, str]:
    """Write each frame to ``<output_dir>/<name>`` in order and return the locations.

    Later frames may be derived from tables read back from earlier ones, so an
    expensive shared step runs once and the lineage of the rest stays short.
    """
    paths = {}
    for name, df in frames.items():
        paths[name] = f"{output_dir}/{name}"
        write_table(df, paths[name])
    return paths
