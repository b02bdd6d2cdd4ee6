"""Publish the final and error tables to the SQL database that downstream users query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsieve.operators.validation import LoadOptions
from feedsieve.plans.load import ERROR_TABLE, FINAL_TABLE, load_invoices
from feedsieve.schema import CLOSING_TIME, ERROR_COLUMNS, FIELDS
from feedsieve.session import create_literal_df
from feedsieve.sinks.database import Database
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_masters, read_staged

DATABASE_URL_SETTING = "spark.feedsieve.database.url"


def publish(warehouse: Warehouse, database: Database) -> dict[str, int]:
    """Overwrite both published tables together and return their new row counts."""
    tables = {
        database.final_table: warehouse.table(FINAL_TABLE).read().select(*FIELDS),
        database.error_table: warehouse.table(ERROR_TABLE)
        .read()
        .select(*ERROR_COLUMNS),
    }
    return database.replace(warehouse.spark, tables)


def publish_database_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the staged invoices, publish the result, and return each database table's row count.

    `database` defaults to the URL in the session's `DATABASE_URL_SETTING`. If that is also unset,
    a local session publishes to an embedded database in the output directory.
    """
    warehouse = Warehouse(spark, output_dir)
    if database is None:
        url = spark.conf.get(DATABASE_URL_SETTING, None)
        database = (
            Database(url)
            if url
            else Database.embedded(spark, f"{warehouse.root}/database")
        )
    staged = read_staged(spark, data_dir)
    masters = read_masters(spark, data_dir)
    load_invoices(staged, masters, warehouse, LoadOptions(CLOSING_TIME))
    counts = publish(warehouse, database)
    return create_literal_df(
        spark, counts.items(), "table_name string, row_count bigint"
    )
