"""Model tests for holdout accuracy and data leakage."""

from __future__ import annotations

import math
import statistics

import numpy as np

from feedsieve.learning import column_roles, fault_profiles, miskeys, prices
from feedsieve.learning.common import HOLDOUT_FROM
from feedsieve.operators.sql import CHECKED_CTE, RAW_CELLS_CTE, TEXT_FIELDS, TYPED_CTE
from feedsieve.schema import FIELDS, TYPED_FIELDS
from feedsieve.sources.tables import read_staged
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    SMALL_MASTER_TABLES,
    read_rows,
    staged_row,
    write_tables,
)


def test_miskeyed_holdout_rows_score_higher(spark, sample_dir):
    labels = {
        row["row_id"]: row["miskeyed"] for row in read_rows(sample_dir, "audit_labels")
    }
    holdout = (
        miskeys.learn_miskeyed_rows(spark, sample_dir).filter("is_holdout").collect()
    )
    negative_scores, positive_scores = (
        np.array(
            [row.miskey_score for row in holdout if labels.get(row.row_id) == label]
        )
        for label in (0, 1)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert len(positive_scores) >= 20 and roc_auc >= 0.88


def test_saved_model_scores_every_row_and_ignores_holdout_labels(
    spark, awkward_dir, tmp_path, warehouse
):
    tables = generate_edge_case_tables()
    scores = miskeys.learn_miskeyed_rows(spark, awkward_dir, warehouse.root).collect()
    assert len(scores) == len(tables["staged_invoices"])
    assert all(0 <= row.miskey_score <= 1 for row in scores)

    model_dir = warehouse.model(miskeys.MODEL_NAME).current_path()
    rescored_df = miskeys.score(read_staged(spark, awkward_dir), model_dir).drop(
        "landed_at"
    )
    assert_same_rows(rescored_df, [(row.row_id, row.miskey_score) for row in scores])

    holdout_ids = {row.row_id for row in scores if row.is_holdout}
    flipped_labels = [
        (row_id, label ^ (row_id in holdout_ids))
        for row_id, label in tables["audit_labels"]
    ]
    data_dir = write_tables(
        tmp_path / "input", **tables | {"audit_labels": flipped_labels}
    )
    assert_same_rows(miskeys.learn_miskeyed_rows(spark, data_dir), scores)


def test_single_class_labels_give_constant_scores(spark, tmp_path):
    rows = [staged_row(row_id, qty=str(10**row_id)) for row_id in range(5)]
    data_dir = write_tables(
        tmp_path, staged_invoices=rows, audit_labels=[(1, 0), (2, 0), (99, 1)]
    )
    scores_df = miskeys.learn_miskeyed_rows(spark, data_dir).select("miskey_score")
    assert scores_df.distinct().count() == 1


def get_price_roles(data_dir: str) -> dict[int, tuple]:
    _, rows = run_sql(
        f"""WITH {TYPED_CTE}
        SELECT row_id, price_amt_p,
            CASE WHEN price_amt_p ISNULL THEN 'impute' WHEN price_amt_p <= 0 THEN 'ignore'
                WHEN landed_at < DATE '2024-11-01' THEN 'train' ELSE 'holdout' END
        FROM typed WHERE qty_p > 0""",
        data_dir,
    )
    return {row_id: (price, role) for row_id, price, role in rows}


def test_median_holdout_price_error_is_within_20_percent(spark, sample_dir):
    actual = get_price_roles(sample_dir)
    holdout = (
        prices.impute_missing_prices(spark, sample_dir)
        .filter("role = 'holdout'")
        .collect()
    )
    relative_errors = [
        abs(row.predicted_price / actual[row.row_id][0] - 1) for row in holdout
    ]
    assert statistics.median(relative_errors) <= 0.2


def test_predicted_prices_are_finite_without_holdout_leakage(
    spark, awkward_dir, tmp_path
):
    roles = {row_id: role for row_id, (_, role) in get_price_roles(awkward_dir).items()}
    predictions = prices.impute_missing_prices(spark, awkward_dir).collect()
    assert_same_rows([row[:2] for row in predictions], roles.items())
    assert all(0 < row.predicted_price < math.inf for row in predictions)

    perturbed_rows = [
        row | {"price_amt": "123456"} if roles.get(row["row_id"]) == "holdout" else row
        for row in generate_edge_case_tables()["staged_invoices"]
    ]
    data_dir = write_tables(tmp_path, staged_invoices=perturbed_rows)
    assert_same_rows(prices.impute_missing_prices(spark, data_dir), predictions)


def test_no_price_is_predicted_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, staged_invoices=[staged_row(1, landed_at=HOLDOUT_FROM)]
    )
    assert_same_rows(
        prices.impute_missing_prices(spark, data_dir), [(1, "holdout", None)]
    )


def get_column_labels(data_dir: str) -> dict[tuple, str | None]:
    """Return each column's ground-truth field, keyed by (delivery, feed, position, value count)."""
    _, rows = run_sql(
        f"""WITH {RAW_CELLS_CTE},
        complete AS (
            SELECT delivery_id FROM raw_cells WHERE role IN {FIELDS}
            GROUP BY delivery_id HAVING count(DISTINCT role) = 7
        )
        SELECT delivery_id, feed_no, cell_no, count(*),
            CASE WHEN delivery_id IN (FROM complete)
                THEN coalesce(max(role) FILTER (role IN {FIELDS}), 'other') END
        FROM raw_cells WHERE cell <> '' GROUP BY 1, 2, 3 HAVING count(*) >= 5""",
        data_dir,
    )
    return {row[:4]: row[4] for row in rows}


def test_holdout_columns_are_classified_accurately(spark, sample_dir):
    labels = get_column_labels(sample_dir)
    predictions = column_roles.learn_column_roles(spark, sample_dir).collect()
    assert_same_rows([row[:4] for row in predictions], labels)
    labeled_holdout = [row for row in predictions if row.is_holdout and labels[row[:4]]]
    assert {row.feed_no for row in labeled_holdout} == {4, 7, 10} and len(
        labeled_holdout
    ) >= 100
    assert (
        statistics.mean(
            row.predicted_field == labels[row[:4]] for row in labeled_holdout
        )
        >= 0.9
    )


def test_all_edge_case_columns_are_assigned_a_role(spark, awkward_dir):
    predictions = column_roles.learn_column_roles(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in predictions], get_column_labels(awkward_dir))
    assert {row.predicted_field for row in predictions} <= set(column_roles.ROLES)


def test_columns_default_to_other_without_training_labels(spark, tmp_path):
    holdout = [
        row
        for row in generate_edge_case_tables()["raw_feed_rows"]
        if row[2] in (4, 7, 10)
    ]
    predictions_df = column_roles.learn_column_roles(
        spark, write_tables(tmp_path, raw_feed_rows=holdout)
    )
    assert_same_rows(predictions_df.select("predicted_field").distinct(), [("other",)])


def test_partners_are_clustered_by_error_rates(spark, data_dir):
    malformed_sql = " OR ".join(
        f"({f} <> '' AND {f}_p ISNULL) IS TRUE" for f in TYPED_FIELDS
    )
    _, expected = run_sql(
        f"""WITH {CHECKED_CTE}
        SELECT partner_code_p,
            avg(list_bool_or([coalesce(text, '') = '' FOR text IN [{TEXT_FIELDS}]])::INT),
            avg(({malformed_sql})::INT),
            avg(((cust_name <> '' AND NOT name_listed) IS TRUE)::INT),
            avg(((warehouse_loc <> '' AND NOT place_listed) IS TRUE)::INT)
        FROM checked WHERE partner_code_p NOTNULL GROUP BY 1 HAVING count(*) >= 20""",
        data_dir,
    )
    partners = fault_profiles.cluster_partner_faults(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in partners], expected)

    rates = np.array([row[1:5] for row in partners])
    cluster_ids, assignments = np.unique(
        [row.cluster_no for row in partners], return_inverse=True
    )
    centroids = np.array(
        [rates[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    sq_distances = ((rates[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rates)), assignments]
    assert set(cluster_ids) <= set(range(5))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((rates - rates.mean(axis=0)) ** 2).sum()
    )


def test_partners_with_equal_error_rates_form_one_cluster(spark, tmp_path):
    rows = [
        staged_row(row_id, partner_code=str(50 + row_id % 2)) for row_id in range(40)
    ]
    data_dir = write_tables(tmp_path, staged_invoices=rows, **SMALL_MASTER_TABLES)
    partners_df = fault_profiles.cluster_partner_faults(spark, data_dir)
    assert_same_rows(partners_df, [(code, 0.0, 0.0, 0.0, 1.0, 0) for code in (50, 51)])
