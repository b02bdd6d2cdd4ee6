"""Read the stored raw tables as wide DataFrames with their source column names."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.headers import position_of
from feedsieve.operators.staging import Layouts, feed_no_for_table
from feedsieve.plans.ingest import RAW_TABLES, ingest
from feedsieve.schema import CLOSING_TIME, FEED_LAYOUTS
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.deliveries import union_deliveries
from feedsieve.sources.landing import read_dropped_files, read_mailbox

# These cannot collide with source column names, whose spaces are normalized to underscores.
LINEAGE_COLUMNS = ("table name", "record no")


def read_raw_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read any raw table, feed or not, with only the columns retained from its file, in order."""
    records = (
        warehouse.table(RAW_TABLES).read().filter(F.col("table_name") == table_name)
    )
    header = records.select("column_names").first()
    if header is None:
        raise LookupError(f"there is no raw table {table_name!r}")
    return records.select(
        [F.get("cells", i).alias(name) for i, name in enumerate(header[0])]
    )


def read_feed_tables(
    warehouse: Warehouse, layouts: Layouts = FEED_LAYOUTS
) -> dict[int, DataFrame]:
    """Map each feed number to the union of its raw tables, matched by lowercased column name.

    Each result has LINEAGE_COLUMNS followed by every column found in the feed's files, null where
    a file lacks it. If lowercasing creates duplicate names within a file, the first is used.
    """
    records = (
        warehouse.table(RAW_TABLES)
        .read()
        .withColumns(
            {
                "feed_no": feed_no_for_table(F.col("table_name"), layouts),
                "names": F.transform("column_names", lambda name: F.lower(name)),
            }
        )
    )
    headers = records.filter(F.isnotnull("feed_no") & (F.col("record_no") == 1))
    feed_columns = (
        headers.select("feed_no", F.explode("names").alias("name")).distinct().collect()
    )

    def build_feed_table(feed_no: int, prefix: str) -> DataFrame:
        column_names = sorted(
            row.name for row in feed_columns if row.feed_no == feed_no
        )
        cells = [
            F.get("cells", position_of(F.col("names"), F.lit(name)))
            for name in column_names
        ]
        # The prefix filter is pushed down to the Parquet scan to skip other feeds' files.
        feed_filter = F.col("table_name").startswith(prefix) & (
            F.col("feed_no") == feed_no
        )
        return (
            records.filter(feed_filter)
            .select("table_name", "record_no", *cells)
            .toDF(*LINEAGE_COLUMNS, *column_names)
        )

    return {
        feed.feed_no: build_feed_table(feed.feed_no, feed.table) for feed in layouts
    }


def raw_tables_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all deliveries and unpivot each feed's table to one row per non-null cell."""
    warehouse = Warehouse(spark, output_dir)
    deliveries = union_deliveries(
        read_mailbox(spark, data_dir), read_dropped_files(spark, data_dir)
    )
    ingest(deliveries, warehouse, CLOSING_TIME)
    tables = read_feed_tables(warehouse)
    cells = [
        _unpivot_non_null_cells(feed_no, df, df.columns[len(LINEAGE_COLUMNS) :])
        for feed_no, df in tables.items()
    ]
    return functools.reduce(DataFrame.union, cells)


def _unpivot_non_null_cells(
    feed_no: int, df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    # Reference columns by position, because their names may contain special characters.
    aliases = [f"cell_{i}" for i in range(len(column_names))]
    names_and_values = [
        F.lit(list(column_names)).cast("array<string>"),
        F.array(*aliases).cast("array<string>"),
    ]
    cells = df.toDF("table_name", "record_no", *aliases).select(
        F.lit(feed_no).alias("feed_no"),
        "table_name",
        "record_no",
        F.inline(F.arrays_zip(*names_and_values)).alias("column_name", "cell"),
    )
    return cells.filter(F.isnotnull("cell"))
