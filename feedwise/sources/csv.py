"""Lossless CSV folders: header row, quotes that survive newlines, no trimming.

A null is written as an empty field and an empty string as a quoted "", so the
two stay distinct; fields holding quotes or newlines are quoted. On read the
parser returns quoted empty fields as a marker that is turned back into "",
since Spark would otherwise read both as null. White space is never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

_COMMON = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
           "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "nullValue": ""}
# What the reader returns for a quoted empty field before it is mapped back to "".
_QUOTED_EMPTY = "\u0000\u0001quoted-empty\u0001\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV part files, each with a header."""
    df.write.mode(mode).options(**_COMMON).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Read a CSV folder with a declared schema (no inference).

    Multi-line parsing is needed when fields hold newlines; turn it off for
    files without them so large files can be split.
    """
    raw = (spark.read.schema(schema).options(**_COMMON).option("multiLine", str(multiline).lower())
           .option("mode", "FAILFAST").option("emptyValue", _QUOTED_EMPTY).csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c == _QUOTED_EMPTY, F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
