"""Tests for the ML models: accuracy on held-out data, and behaviour on small or edge-case inputs."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from marketflow.learning.cancellation import CancellationModel
from marketflow.learning.categories import CategoryModel
from marketflow.learning.recommender import CategoryMixtureRecommender
from marketflow.learning.segments import CustomerSegments
from marketflow.operators.orders import select_line_fields, parse_order_timestamps
from marketflow.plans.dataset import HOLDOUT_START, Dataset
from marketflow.plans.models import queries
from tests.builders import make_catalog_df, order, make_orders_df, rows


def test_recommender_outperforms_popularity_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    lines_df = select_line_fields(
        parse_order_timestamps(Dataset(spark, data_dir).orders()), "product_id"
    ).dropna(subset="product_id")
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_train in rows(
        lines_df, "customer_id", "product_id", lines_df.sent_at < HOLDOUT_START
    ):
        (train_purchases if is_train else holdout_purchases)[user].add(product)
    for user, *recommendation in rows(
        queries.learn_product_recommendations(spark, data_dir)
    ):
        recommendations[user].append(recommendation)

    best_sellers = [
        product
        for product, _ in Counter(
            item for purchased in train_purchases.values() for item in purchased
        ).most_common()
    ]
    hits = baseline_hits = 0
    for user, purchased in train_purchases.items():
        ranks, products, scores = zip(*recommendations[user])
        assert ranks == tuple(range(1, 11)) and len(set(products) - purchased) == 10
        assert list(scores) == sorted(scores, reverse=True)
        baseline_products = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        hits += bool(holdout_purchases[user] & set(products))
        baseline_hits += bool(holdout_purchases[user] & set(baseline_products))
    assert hits > 1.2 * baseline_hits


def test_recommender_excludes_purchased_products(spark):
    orders_df = make_orders_df(
        spark, [order(1, "all", range(2_500)), order(2, "most", [*range(2_498), None])]
    )
    assert rows(
        CategoryMixtureRecommender.fit(orders_df).recommend(), "user_id", "product_id"
    ) == [("most", "2498"), ("most", "2499")]


def test_category_model_outperforms_majority_class_baseline(spark, data_dir):
    predictions = queries.learn_product_categories(spark, data_dir).collect()
    train_counts = Counter(row.category for row in predictions if row.split == "train")
    holdout_rows = [row for row in predictions if row.split == "test"]
    baseline_accuracy = np.mean(
        [row.category == train_counts.most_common(1)[0][0] for row in holdout_rows]
    )
    assert (
        np.mean([row.category == row.predicted for row in holdout_rows])
        >= baseline_accuracy + 0.3
    )
    assert all(
        row.predicted in train_counts and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_category_model_ignores_case_and_falls_back_to_majority_class(spark):
    train_entries = [
        {"name": "lamp", "category": "Light"},
        {"tags": ["стол"], "category": "Desk"},
        {"category": "Desk"},
    ]
    catalog_df = make_catalog_df(
        spark, [{"name": "LAMP"}, {"name": "lamp"}, {"name": "unheard"}, {}]
    )
    model = CategoryModel.fit(make_catalog_df(spark, train_entries))
    predictions = rows(model.predict(catalog_df), "predicted", "confidence")
    assert predictions == [
        ("Desk", 2 / 3),
        ("Desk", 2 / 3),
        predictions[3],
        ("Light", predictions[3][1]),
    ]
    untrained_predictions_df = CategoryModel.fit(make_catalog_df(spark, [])).predict(
        catalog_df
    )
    assert set(rows(untrained_predictions_df, "predicted", "confidence")) == {(None, 0)}


def test_cancelled_orders_have_higher_risk_scores(spark, data_dir):
    predictions = queries.learn_cancellation_risk(spark, data_dir).collect()
    cancelled_risks = np.array(
        [row.risk for row in predictions if row.state == "Cancelled"]
    )
    completed_risks = np.array(
        [row.risk for row in predictions if row.state == "Completed"]
    )
    assert (np.sign(cancelled_risks[:, None] - completed_risks).mean() + 1) / 2 >= 0.62
    assert all(0 <= row.risk <= 1 for row in predictions)


@pytest.mark.parametrize("history", [[], [order(1, "c", [None])]])
def test_risk_model_fits_without_cancellations_and_ignores_state_when_scoring(
    spark, history
):
    scored_df = CancellationModel.fit(make_orders_df(spark, history)).score(
        make_orders_df(
            spark,
            [
                order(2, "new", None, state)
                for state in ("Cancelled", "Completed", None)
            ],
        )
    )
    ((risk,),) = set(rows(scored_df, "risk"))
    assert 0 < risk < 1


def test_segments_explain_profile_variance_and_centroid_distances_are_exact(
    spark, data_dir
):
    line_counts = Counter(
        rows(
            select_line_fields(Dataset(spark, data_dir).orders(), "category"),
            "customer_id",
            "category",
        )
    )
    categories = sorted({category for _, category in line_counts} - {None})
    customers, units, segments, distances = zip(
        *rows(queries.learn_customer_segments(spark, data_dir))
    )
    counts = np.array(
        [
            [line_counts[customer, category] for category in categories]
            for customer in customers
        ]
    )
    profiles, segments = counts / counts.sum(axis=1, keepdims=True), np.array(segments)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segments]
    )
    assert list(units) == list(counts.sum(axis=1)) and set(segments) <= set(range(8))
    assert distances == pytest.approx(
        ((profiles - centroids) ** 2).sum(axis=1), abs=1e-9
    )
    assert sum(distances) <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_equal_profiles_share_a_segment(spark):
    customer_categories = {"a": "xy", "b": "xxyy", "c": "x", "d": [None]}
    orders_df = make_orders_df(
        spark,
        [
            order(1, customer, [{"category": category} for category in categories])
            for customer, categories in customer_categories.items()
        ],
    )
    members_df = CustomerSegments.fit(orders_df).members
    (_, segment_a, distance), (_, segment_b, _), (_, segment_c, _) = rows(
        members_df, "customer_id", "segment", "distance"
    )
    assert segment_a == segment_b != segment_c and distance == 0


@pytest.mark.parametrize("categories", [8, 1024])
def test_customers_with_disjoint_categories_get_separate_segments(spark, categories):
    order_rows = [
        order(
            1,
            customer,
            [{"category": f"{customer}{n}"} for n in range(categories // 2)],
        )
        for customer in "ab"
    ]
    segments, distances = zip(
        *rows(
            CustomerSegments.fit(make_orders_df(spark, order_rows)).members,
            "segment",
            "distance",
        )
    )
    assert len(set(segments)) == 2 and distances == pytest.approx((0, 0))
