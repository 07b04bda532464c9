"""Where jobs write the tables they produce."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.session import ensure_checkpoint_dir


def fresh_output_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new folder for job output: under ``base`` if given, else under the shared checkpoint folder."""
    root = base or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/marquee-output/{name}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table (lineage starts at the files)."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)
