"""Every relational query against its expected-result SQL, run in DuckDB over the raw tables.

Both the odd folder (nulls, repeats, junk) and sf0.01 are checked.
"""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql
from tillage.plans import catalogue, deliveries, housing

EXACT = [
    (catalogue, "clean_products"),
    (catalogue, "product_category_summary"),
    (catalogue, "product_quality_report"),
    (catalogue, "product_cast_failures"),
    (catalogue, "product_availability_by_category"),
    (catalogue, "brand_inventory_value"),
    (catalogue, "product_id_conflicts"),
    (housing, "housing_band_counts"),
    (housing, "housing_band_shares"),
    (housing, "housing_stage_counts"),
    (housing, "housing_split"),
    (housing, "housing_train_band_counts"),
    (housing, "housing_quality_report"),
    (housing, "housing_guarded_rows"),
    (housing, "housing_band_by_proximity"),
    (housing, "housing_income_value_crosstab"),
    (housing, "housing_category_indexes"),
    (housing, "housing_label_index"),
    (deliveries, "late_line_features"),
    (deliveries, "late_order_features"),
    (deliveries, "late_order_class_counts"),
    (deliveries, "late_order_join_losses"),
    (deliveries, "late_order_stage_counts"),
    (deliveries, "late_rate_by_lead_time"),
    (deliveries, "late_rate_by_ship_mode"),
    (deliveries, "late_rate_by_route"),
    (deliveries, "late_rate_by_priority"),
    (deliveries, "supplier_late_rates"),
    (deliveries, "customer_late_orders"),
    (deliveries, "monthly_late_rate"),
    (deliveries, "late_order_majority_baseline"),
    (deliveries, "late_order_split"),
    (deliveries, "late_order_split_counts"),
    (deliveries, "order_line_date_quality"),
    (deliveries, "repeated_order_lines"),
    (deliveries, "current_order_lines"),
]

# Doubles from trigonometry or long floating sums: equal to about 1e-12.
CLOSE = [
    (housing, "housing_features"),
    (housing, "housing_development_summary"),
    (housing, "housing_neighbour_values"),
    (deliveries, "late_order_feature_profile"),
    (deliveries, "late_order_feature_auc"),
]


@pytest.mark.parametrize("module,name", EXACT, ids=[n for _, n in EXACT])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_expected_sql(spark, request, module, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(module, name)(spark, folder)
    assert_matches_sql(df, folder, getattr(module, f"{name.upper()}_SQL"), places=9)


@pytest.mark.parametrize("module,name", CLOSE, ids=[n for _, n in CLOSE])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_expected_sql_closely(spark, request, module, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(module, name)(spark, folder)
    assert_matches_sql(df, folder, getattr(module, f"{name.upper()}_SQL"), places=6)
