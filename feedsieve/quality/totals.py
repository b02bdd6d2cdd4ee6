"""Cast exact decimal totals to 64-bit report columns, with overflow detection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedsieve.session import materialize

log = logging.getLogger(__name__)


def narrow_total_to_bigint(report_df: DataFrame, total_col: str) -> DataFrame:
    """Materialize `report_df` and cast its decimal `total_col` to bigint.

    Values that overflow become null, and a warning is logged.
    """
    bigint_total = F.col(total_col).try_cast("bigint")
    observation = Observation()
    overflow_row = F.when(
        F.isnotnull(total_col) & F.isnull(bigint_total),
        F.to_json(F.struct(*report_df.columns)),
    )
    metrics = F.count(overflow_row).alias("rows"), F.max(overflow_row).alias("example")
    materialized_df = materialize(report_df.observe(observation, *metrics), "totals")
    if count := observation.get["rows"]:
        example = observation.get["example"]
        log.warning(
            "%s exceeds 64 bits in %d rows, such as %s", total_col, count, example
        )
    return materialized_df.withColumn(total_col, bigint_total)
