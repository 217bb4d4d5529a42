"""Tests that validate the models against brute-force results and held-out orders."""

import math
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from orderlake.demo import TRAINING_CUTOFF
from orderlake.models.baskets import frequent_baskets, sku_recommendations
from orderlake.models.predictions import (
    delivery_days_model,
    payment_decline_model,
    predict_payment_declines,
)
from orderlake.warehouse.schema import LOADED_LINES
from tests.comparison import rows_of, get_reference_rows
from tests.shop import ShopBuilder

BEFORE, AFTER = "2024-05-31", "2024-06-01"


@pytest.fixture(params=["sample", "large"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_baskets(folder, date_filter=lambda day: True):
    baskets = defaultdict(set)
    for line in get_reference_rows(folder, "stored_lines"):
        if date_filter(line["business_date"]):
            baskets[line["order_key"]].add(line["sku"])
    return list(baskets.values())


def expected_itemsets(baskets):
    basket_ids_by_sku = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for sku in basket:
            basket_ids_by_sku[sku].add(basket_id)

    def extend_itemset(skus, candidate_ids):
        for sku, basket_ids in basket_ids_by_sku.items():
            if (not skus or sku > skus[-1]) and len(
                common_ids := candidate_ids & basket_ids
            ) >= max(5, len(baskets) / 500):
                yield "|".join([*skus, sku]), len(skus) + 1, len(common_ids)
                yield from extend_itemset([*skus, sku], common_ids)

    return rows_of(
        itemset
        for itemset in extend_itemset([], set(range(len(baskets))))
        if itemset[1] > 1
    )


def test_large_basket_counts_towards_min_support(spark, tmp_path):
    shop = ShopBuilder()
    baskets = (
        ["ABCC"] * 4
        + ["AD"] * 3
        + [["A", "B", "C", "D", None, *(f"bulk{n}" for n in range(3000))]]
    )
    for order_number, basket in enumerate(baskets):
        for quantity, sku in enumerate(basket):
            shop.line(str(order_number), sku=sku, quantity=quantity)
    itemsets_df = frequent_baskets(spark, shop.land(tmp_path))
    assert dict(rows_of(itemsets_df, "skus", "baskets")) == dict.fromkeys(
        ["A|B", "A|C", "B|C", "A|B|C"], 5
    )


def test_recommendations_exclude_orders_after_training_period(spark, tmp_path):
    shop = ShopBuilder()
    for order_number, day, sku in [
        ("1", BEFORE, "it's"),
        ("2", BEFORE, "B"),
        ("3", AFTER, "B"),
        ("3", AFTER, "later"),
    ]:
        shop.line(order_number, day, sku)
    assert set(rows_of(sku_recommendations(spark, shop.land(tmp_path)))) == {
        ("it's", 1, "B"),
        ("B", 1, "it's"),
    }


def test_holdout_labels_do_not_leak_into_scores(spark, tiny, tmp_path):
    lines_df = LOADED_LINES.read(spark, tiny)
    status = col("payment_status")
    is_accepted_holdout = (status == "ACCEPTED") & (
        col("business_date") >= TRAINING_CUTOFF
    )
    relabelled_df = lines_df.withColumn(
        "payment_status", when(is_accepted_holdout, "REJECTED").otherwise(status)
    )
    original_scores, relabelled_scores = (
        dict(
            predict_payment_declines(df, TRAINING_CUTOFF, str(tmp_path / name))
            .drop("rejected")
            .collect()
        )
        for name, df in {"original": lines_df, "changed": relabelled_df}.items()
    )
    assert relabelled_scores == pytest.approx(original_scores)


@pytest.mark.parametrize("training_orders", [0, 1])
def test_models_score_edge_case_orders_with_minimal_training_data(
    spark, tmp_path, training_orders
):
    shop = ShopBuilder()
    for order_number in range(training_orders):
        shop.line(str(order_number), BEFORE, payment_status="ACCEPTED", delivery_days=4)
    shop.line("blank", AFTER, payment_status="REJECTED", created_at=None)
    shop.line(
        "unseen",
        AFTER,
        payment_status="ACCEPTED",
        order_total="-5",
        installments=2**62,
        region_code="new",
    )
    folder = shop.land(tmp_path)
    assert (
        payment_decline_model(spark, folder).filter(col("score").between(0, 1)).count()
        == 2
    )
    assert (
        delivery_days_model(spark, folder)
        .filter(col("predicted_days").between(0, 4))
        .count()
        == 2
    )
