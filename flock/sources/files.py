"""File sinks: lossless CSV exports and plain-text line feeds.

CSV with default options loses data (line breaks split rows, empty strings
read back as null, edge spaces trimmed, timestamps cut to milliseconds).
The options here keep every string: fields are quoted with '"' and escaped
by doubling, white space is kept, and files are read back with multiLine.
A null is written as an unquoted empty field and an empty string as "";
on reading, the quoted empty field comes back through a marker value that
is mapped to "" again.  Multi-line CSV cannot be split on read, so keep
Parquet for working tables and use CSV for export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flock.functions.text import strip_line_breaks

_EMPTY_MARK = "\u0000flock-empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite ``path`` (any Hadoop file system URI) with ``df`` as CSV with a header."""
    df.write.mode("overwrite").options(sep=sep, **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a folder written by ``write_csv`` back under ``schema``."""
    raw = (spark.read.schema(schema).options(sep=sep, multiLine="true", emptyValue=_EMPTY_MARK,
                                             **CSV_OPTIONS).csv(path))
    cols = [F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)


def text_lines(posts: DataFrame, text_col: str = "tweet") -> DataFrame:
    """(value): one line per row with text; line breaks become single spaces."""
    return posts.filter(F.col(text_col).isNotNull()).select(strip_line_breaks(text_col).alias("value"))


def write_text(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a single string column as text files, one line per row."""
    lines.write.mode(mode).text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)
