"""Check each model's accuracy on holdout data and guard against data leakage."""

from collections import Counter, defaultdict

import numpy
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.comparing import assert_equals_sql, connect, get_sql_definitions, rows_of
from tillhouse.dates import FORECAST_START, HOLDOUT_START
from tillhouse.models import (
    categories,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import DIM_PRODUCTS, FCT_SALES


def load_labelled_sales(data_dir):
    with connect(data_dir) as connection:
        return connection.sql("""
            SELECT customer_id, product_id, coalesce(category, 'General') AS category, sale_date, quantity,
                   CAST(coalesce(discount, 0) AS DOUBLE) AS discount
            FROM fct_sales LEFT JOIN dim_products USING (product_id)""").df(
            date_as_object=True
        )


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_forecast_covers_every_category_and_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecast_pdf = (
        demand.forecast_category_demand(spark, data_dir).toArrow().to_pandas()
    )
    daily_units = (
        load_labelled_sales(data_dir).groupby(["category", "sale_date"]).quantity.sum()
    )

    assert (
        len(forecast_pdf)
        == 28 * daily_units.index.get_level_values("category").nunique()
    )
    for row in forecast_pdf.itertuples():
        trailing_units = sum(
            units
            for day, units in daily_units[row.category].items()
            if 0 < (FORECAST_START - day).days <= 28
        )
        assert (row.actual_units, row.baseline_units) == (
            daily_units.get((row.category, row.day), 0),
            trailing_units / 28,
        )
        assert 0 <= row.forecast_units < numpy.inf


def test_forecast_outperforms_trailing_mean_baseline(spark, large_dir, warehouse):
    forecast_pdf = (
        demand.forecast_category_demand(spark, large_dir, warehouse.folder)
        .toArrow()
        .to_pandas()
    )
    errors = {
        f"{method}_error": (forecast_pdf[f"{method}_units"] - forecast_pdf.actual_units)
        .abs()
        .sum()
        for method in ("forecast", "baseline")
    }
    assert errors["forecast_error"] <= 0.9 * errors["baseline_error"]
    assert warehouse.table(demand.DEMAND_FORECAST).notes == pytest.approx(errors)


def test_elasticity_matches_least_squares_fit(spark, awkward_dir):
    sales_pdf = load_labelled_sales(awkward_dir).query(
        "quantity > 0 and 0 <= discount < 1"
    )
    expected = []
    for category, group in sales_pdf.groupby("category"):
        coefficients = numpy.polyfit(
            numpy.log(1 - group.discount), numpy.log(group.quantity), 1
        )
        expected.append(
            (
                category,
                len(group),
                *(pytest.approx(value, abs=1e-9) for value in coefficients),
            )
        )
    assert rows_of(demand.discount_elasticity(spark, awkward_dir)) == expected


def test_elasticity_is_null_for_constant_discount(spark, awkward_dir):
    sales_df, products_df = read_tables(spark, awkward_dir, FCT_SALES, DIM_PRODUCTS)
    elasticity_df = demand.fit_elasticity(
        sales_df.where("discount = 0.11"), products_df
    )
    assert set(rows_of(elasticity_df, "elasticity", "intercept")) == {(None, None)}


@pytest.mark.parametrize("folder", ["typical_dir", "large_dir"])
def test_segmentation_converges_with_low_inertia(spark, request, folder):
    customers_pdf = (
        segments.customer_segments(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    features = numpy.log1p(
        customers_pdf[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[customers_pdf.index, customers_pdf.segment].sum()
        <= 0.35 * (features.values**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95


@pytest.mark.parametrize("folder", ["typical_dir", "large_dir"])
def test_repeat_purchase_scores_meet_auc_and_brier_thresholds(spark, request, folder):
    scores_pdf = (
        repeat_purchase.repeat_purchase_scores(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    labels = scores_pdf.bought_again

    assert scores_pdf.probability.between(0, 1).all()
    assert (
        roc_auc(scores_pdf.probability, labels)
        >= roc_auc(-scores_pdf.recency_days, labels) - 0.03
    )
    assert ((scores_pdf.probability - labels) ** 2).mean() <= 0.85 * labels.var(ddof=0)


def test_every_scored_customer_gets_a_segment(spark, awkward_dir):
    customers_df = (
        segments.customer_segments(spark, awkward_dir)
        .where("segment BETWEEN 0 AND 4")
        .drop("segment")
    )
    rfm_sql = f"SELECT * EXCLUDE (r_score, f_score, m_score) FROM ({get_sql_definitions()['customer_rfm_scores']})"
    assert_equals_sql(customers_df, awkward_dir, rfm_sql)


def test_identical_rfm_features_share_a_segment_even_with_few_distinct_points(spark):
    rfm_df = spark.range(40).selectExpr(
        "7 AS recency_days", "1 AS frequency", "id % 2 * 100 - 5 AS monetary"
    )
    assert set(rows_of(segments.segment_customers(rfm_df), "monetary", "segment")) == {
        (-5, 0),
        (95, 1),
    }


def test_repeat_purchase_labels_match_reference_implementation(spark, awkward_dir):
    expected = []
    for customer, dates in (
        load_labelled_sales(awkward_dir).groupby("customer_id").sale_date
    ):
        day_offsets = [(day - HOLDOUT_START).days for day in dates]
        if min(day_offsets) < 0:
            expected.append(
                (
                    customer,
                    -max(day for day in day_offsets if day < 0),
                    any(0 <= day < 90 for day in day_offsets),
                )
            )
    scores_df = repeat_purchase.repeat_purchase_scores(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert rows_of(scores_df.drop("probability")) == expected


def split_purchases(data_dir):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for sale in load_labelled_sales(data_dir).dropna(subset="customer_id").itertuples():
        (train_purchases if sale.sale_date < HOLDOUT_START else holdout_purchases)[
            sale.customer_id
        ].add(sale.product_id)
    return train_purchases, holdout_purchases


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, request, warehouse, folder
):
    data_dir = request.getfixturevalue(folder)
    train_purchases, holdout_purchases = split_purchases(data_dir)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = defaultdict(list)
    for customer, *entry in rows_of(
        recommendations.recommend_products(spark, data_dir, warehouse.folder)
    ):
        recs_by_customer[customer].append(entry)

    assert set(recs_by_customer) <= set(train_purchases)
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        recommended = {product for _, product, _ in recs_by_customer[customer]}
        assert [rank for rank, _, _ in recs_by_customer[customer]] == list(
            range(1, len(baseline) + 1)
        )
        assert len(recommended) == len(baseline) and all(
            product in buyer_counts for product in recommended
        )
        assert not recommended & purchased
        assert {
            product for _, product, hit in recs_by_customer[customer] if hit
        } == recommended & holdout_purchases[customer]
        hits += len(recommended & holdout_purchases[customer])
        baseline_hits += len(set(baseline) & holdout_purchases[customer])
    metrics = warehouse.table(recommendations.RECOMMENDATIONS).notes
    assert metrics == {"taste_hits": hits, "baseline_hits": baseline_hits}
    if folder == "large_dir":
        assert hits > baseline_hits


def test_category_predictions_meet_holdout_accuracy_threshold(spark, large_dir):
    predictions_pdf = (
        categories.predict_missing_categories(spark, large_dir).toArrow().to_pandas()
    )
    holdout_pdf = predictions_pdf[predictions_pdf.role == "test"]

    assert (holdout_pdf.category == holdout_pdf.predicted_category).mean() >= 0.85
    assert set(predictions_pdf[predictions_pdf.role == "predict"].category) == {
        "Uncategorized"
    }
    assert set(predictions_pdf.predicted_category) <= set(holdout_pdf.category)


def test_holdout_labels_do_not_leak_into_category_predictions(spark, awkward_dir):
    (products_df,) = read_tables(spark, awkward_dir, DIM_PRODUCTS)
    is_holdout = col("product_key") % categories.HOLDOUT_MODULUS == 0
    relabelled_df = products_df.withColumn(
        "category", when(is_holdout, "Secret").otherwise(col("category"))
    )
    original_predictions, relabelled_predictions, untrained_predictions = (
        rows_of(categories.predict_categories(df), "product_id", "predicted_category")
        for df in (products_df, relabelled_df, products_df.where(is_holdout))
    )
    assert original_predictions == relabelled_predictions
    assert {category for _, category in untrained_predictions} == {None}


def test_holdout_sales_do_not_leak_into_predictions(spark, typical_dir):
    sales_df, products_df = read_tables(spark, typical_dir, FCT_SALES, DIM_PRODUCTS)
    predict_fns = [
        lambda df: demand.forecast_demand(df, products_df, HOLDOUT_START).drop(
            "actual_units"
        ),
        lambda df: recommendations.recommend(df, HOLDOUT_START).drop("hit"),
        lambda df: repeat_purchase.score_repeat_purchase(df, HOLDOUT_START).select(
            "customer_id", F.round("probability", 6)
        ),
    ]
    for predict in predict_fns:
        assert rows_of(predict(sales_df)) == rows_of(
            predict(sales_df.where(col("sale_date") < HOLDOUT_START))
        )
