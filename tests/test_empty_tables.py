"""Check that jobs that collect intermediate results or fit models succeed on empty input tables."""

import pytest

from tests.comparing import assert_matches_definition
from tillhouse.analytics import baskets, customers, identity, sketches
from tillhouse.models import recommendations, repeat_purchase, segments
from tillhouse.plans import backfill, load_run
from tillhouse.quality import profiling
from tillhouse.warehouse import changes


@pytest.mark.parametrize(
    "job",
    [load_run.run_full_load, changes.merge_row_counts, profiling.profile_sales_feed],
)
def test_summaries_return_zero_counts(spark, empty_dir, job):
    assert_matches_definition(job(spark, empty_dir), empty_dir, job.__name__)


@pytest.mark.parametrize(
    "job",
    [
        backfill.replay_monthly_loads,
        baskets.products_bought_together,
        customers.customer_rfm_scores,
        identity.customer_identity_clusters,
        sketches.approx_best_sellers,
        segments.customer_segments,
        repeat_purchase.repeat_purchase_scores,
        recommendations.recommend_products,
    ],
)
def test_reports_have_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
