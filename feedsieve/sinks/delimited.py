"""Write and read back CSV report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.delimited import split_records

RECORDS_PER_FILE = 200_000

# Quote only fields that contain a comma, quote or line break; write all other values unchanged.
# The writer also quotes a leading comment character; setting it to a comma disables that.
_MINIMAL_QUOTING = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "comment": ",",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files to a new directory, each with a header and a capped record count."""
    writer = df.write.options(
        header=True, maxRecordsPerFile=RECORDS_PER_FILE, **_MINIMAL_QUOTING
    )
    writer.partitionBy(*partition_by).csv(path)


def read_written_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_delimited` as unparsed `record_text`, skipping headers."""
    files_df = spark.read.text(path, wholetext=True)
    df = files_df.select(
        F.posexplode(split_records(F.col("value"))).alias("no", "record_text")
    )
    return df.filter(F.col("no") > 0).select("record_text")
