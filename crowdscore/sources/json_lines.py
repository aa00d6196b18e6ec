"""JSON lines export and import of typed records, keeping null members and array order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NESTED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("retweet_of", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])


def finite_or_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values of floating columns with null (JSON has no such numbers)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line in a new folder; null columns are written as explicit null."""
    finite_or_null(df).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines read back with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
