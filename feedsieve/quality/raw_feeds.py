"""Pre-staging reports on raw feeds: header and cell cleaning, length checks and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.headers import column_names, position_of
from feedsieve.functions.logic import with_columns_evaluated_once
from feedsieve.functions.text import clean_cell, is_blank, strip
from feedsieve.functions.values import parsed, decimal_sum
from feedsieve.operators.skew import lookup_join
from feedsieve.operators.staging import (
    Layouts,
    expected_column_names,
    folded_names,
    has_layout,
    with_positions,
    with_role_cells,
)
from feedsieve.quality.totals import narrow_total_to_bigint
from feedsieve.schema import FEED_LAYOUTS, FIELDS, RAW_CELL_WIDTH, STAGING_WIDTHS
from feedsieve.sources.deliveries import pad_cells
from feedsieve.sources.tables import read_table


def count_rows_by_header(raw_rows: DataFrame) -> DataFrame:
    """Count rows per delivery and header, so each header only needs to be parsed once."""
    return raw_rows.groupBy("delivery_id", "feed_no", "header").count()


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List normalized column names by feed and position, marking each as kept or a duplicate."""
    headers = count_rows_by_header(read_table(spark, data_dir, "raw_feed_rows"))
    normalized = with_columns_evaluated_once(
        headers, {"names": column_names(F.col("header"))}
    )
    columns = normalized.select(
        "*", F.posexplode("names").alias("cell_no", "column_name")
    )
    is_first = position_of(F.col("names"), F.col("column_name")) == F.col("cell_no")
    return columns.groupBy(
        "feed_no", "cell_no", "column_name", is_first.alias("kept")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("delivery_id").alias("delivery_count"),
    )


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each record's cells, one per header position, and count the null and trimmed ones."""
    records = read_table(spark, data_dir, "raw_feed_rows").select(
        "row_id", pad_cells(F.col("cells"), F.size("header")).alias("as_sent")
    )
    cells = F.col("cells")
    stripped = F.filter(
        cells, lambda cell, position: cell != F.get("as_sent", position)
    )
    return records.withColumn("cells", F.transform("as_sent", clean_cell)).select(
        "row_id",
        cells,
        F.size(F.filter(cells, lambda cell: cell.isNull())).alias("null_cells"),
        F.size(stripped).alias("stripped_cells"),
    )


def length_violations(
    spark: SparkSession, data_dir: str, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Find cells that exceed their raw or staging column width before they cause a load failure."""
    min_width = min(RAW_CELL_WIDTH, *STAGING_WIDTHS.values())
    candidates = read_table(spark, data_dir, "raw_feed_rows").filter(
        F.exists("cells", lambda cell: F.octet_length(cell) > min_width)
    )
    cells = (
        with_positions(candidates, FIELDS, layouts)
        .withColumn("names", column_names(F.col("header")))
        .select("*", F.posexplode("cells").alias("cell_no", "cell"))
    )
    cell_no = F.col("cell_no")
    name = F.get("names", cell_no)
    widths = [
        F.when(F.col(f"{f}_at") == cell_no, width)
        for f, width in STAGING_WIDTHS.items()
    ]
    cell_lengths = cells.filter(position_of(F.col("names"), name) == cell_no).select(
        "row_id",
        "cell_no",
        name.alias("column_name"),
        F.length(strip("cell")).alias("cell_length"),
        F.least(F.lit(RAW_CELL_WIDTH), *widths).alias("max_length"),
    )
    return cell_lengths.filter("cell_length > max_length")


def schema_drift(
    spark: SparkSession, data_dir: str, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Report missing and added columns in each delivery relative to its feed's expected layout."""
    headers = count_rows_by_header(
        read_table(spark, data_dir, "raw_feed_rows").filter(has_layout(layouts))
    )
    name_exprs = {
        "sent": folded_names(F.col("header")),
        "agreed": expected_column_names(layouts),
    }
    schemas = with_columns_evaluated_once(headers, name_exprs)
    differences = F.create_map(
        F.lit("missing"),
        F.array_except("agreed", "sent"),
        F.lit("added"),
        F.array_except("sent", "agreed"),
    )
    drifts = schemas.select("*", F.explode(differences).alias("drift", "names"))
    is_required = F.array_contains(
        F.slice("agreed", 1, len(FIELDS)), F.col("column_name")
    )
    return (
        drifts.withColumn("column_name", F.explode("names"))
        .withColumn("blocks_staging", is_required)
        .groupBy("delivery_id", "feed_no", "drift", "column_name", "blocks_staging")
        .agg(F.sum("count").alias("row_count"))
    )


def brand_transport_mix(
    spark: SparkSession, data_dir: str, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Aggregate row counts and quantity by brand and transport mode, which staging drops."""
    layouts = [feed for feed in layouts if feed.brand or feed.transport]
    raw_rows = read_table(spark, data_dir, "raw_feed_rows").filter(has_layout(layouts))
    dimensions = [
        F.when(is_blank(role), "UNKNOWN").otherwise(F.upper(role)).alias(role)
        for role in ("brand", "transport")
    ]
    totals = (
        with_role_cells(raw_rows, ["brand", "transport", "qty"], layouts)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(decimal_sum(parsed("qty"))).alias("total_qty"),
        )
    )
    totals = narrow_total_to_bigint(totals, "total_qty")
    brand_totals = totals.groupBy("brand").agg(F.sum("row_count").alias("brand_rows"))
    share = (F.col("row_count") / F.col("brand_rows")).alias("brand_share")
    return lookup_join(totals, brand_totals, ["brand"]).select(*totals.columns, share)
