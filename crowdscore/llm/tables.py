"""Reading input tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.session import new_work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared work folder and read it from there.

    This cuts the lineage: a lost executor costs a reread, not the work before it. The
    planner also sees the table's size, so it broadcasts small sides and splits hot keys
    of joins by itself.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """About `rows` rows of df, the same ones on every run, chosen by a hash of the given columns."""
    total = df.count()
    share = min(1.0, rows / max(total, 1))
    return df.where(F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) < int(share * (1 << 30)))
