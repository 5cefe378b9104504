"""Physical plans: filters reach the scan, Python runs only for pixels, no Cartesian products."""

import contextlib
import io

import pytest

from starfold.plans import ingest, media, rankings, recommend
from starfold.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("fn", [
    rankings.rankings_recent, rankings.rankings_all_slices, recommend.recommend_llr,
    recommend.cooccurrence_counts, recommend.recommend_cohort, ingest.ingest_archive_batch,
     ingest.daily_refresh_rankings,
])
def test_no_python_and_no_cartesian_product(spark, sf0001, fn):
    text = plan(fn(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "EvalPython" not in text and "MapInPandas" not in text


def test_ingestion_reads_the_archive_once(spark, sf0001):
    # The only read reduces the events and writes them; the plan starts from what was written.
    text = plan(ingest.ingest_archive_batch(spark, sf0001))
    assert "archive_events.parquet" not in text and "pairs-" in text


def test_cohort_models_read_ratings_three_times(spark, sf0001):
    edges = recommend.cohort_edges(read_table(spark, sf0001, "ratings"))
    assert plan(edges).count("FileScan") == 3


def test_window_filter_reaches_the_scan(spark, sf0001):
    text = plan(rankings.rankings_recent(spark, sf0001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "ReadSchema: struct<repo_id:bigint,created_at:timestamp>" in text


def test_slice_bounds_join_is_broadcast(spark, sf0001):
    text = plan(rankings.rankings_all_slices(spark, sf0001))
    assert "BroadcastNestedLoopJoin" in text
    assert text.count("BroadcastNestedLoopJoin") == 1


def test_image_scores_read_only_pixels_needed(spark, sf0001):
    text = plan(media.image_complexity_scores(spark, sf0001))
    assert "MapInPandas" in text
