"""Column-level data profiling for any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_SCHEMA = """
    ordinal int, column_name string, data_type string, row_count bigint, null_count bigint,
    distinct_count bigint"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and exact null and distinct counts, in one scan."""
    column_stats = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(df[name])).alias("null_count"),
            F.count_distinct(df[name]).alias("distinct_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
