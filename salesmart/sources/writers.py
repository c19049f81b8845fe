"""Writers of the load's side outputs.

Reject files are comma-separated UTF-8 text without a header row. Values that
hold a comma, quote or line break are quoted with doubled inner quotes;
leading and trailing spaces are kept (Spark trims them by default), and
NULL is written as an empty field while the empty string is written as "".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REJECT_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def write_rejects(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Write rows in a declared reject layout as a headerless CSV folder."""
    df.select(*[df[f.name].cast(f.dataType) for f in schema.fields]).write.options(**REJECT_CSV_OPTIONS).csv(
        path
    )


# On read, an unquoted empty field maps to this marker and so to NULL, while a
# quoted "" stays the empty string; the marker itself never occurs in text data.
_READ_NULL_MARKER = "\u0000"


def read_rejects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**REJECT_CSV_OPTIONS, multiLine="true", nullValue=_READ_NULL_MARKER)
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
