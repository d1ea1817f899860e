"""CSV export of reports and its typed read-back.

Reports leave the system as UTF-8 CSV with a header row, timestamps written as
``yyyy-MM-dd HH:mm:ss.SSS`` (finer parts are cut) and nulls as empty fields.  Reading back always
uses the report's declared schema: inference would turn digit-only lead ids
with leading zeros into integers and lose the zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    # An empty field is null; an empty string is written quoted so that it
    # stays distinguishable from null.
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "multiLine": "true",
    # Spaces around a value belong to it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: What the reader gives for a quoted empty field, before it becomes an empty string.
_EMPTY = "\x00empty\x00"


def write_report_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``df`` as CSV part files into the folder ``path``.

    The default mode refuses to write into an existing folder, so a report
    never mixes with an older export.  Rows are written by the executors; the
    driver only commits the output.
    """
    df.write.mode(mode).options(**_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a folder written by :func:`write_report_csv` with ``schema``."""
    rows = spark.read.schema(schema).options(**_OPTIONS).option("emptyValue", _EMPTY).option("mode", "FAILFAST").csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})
