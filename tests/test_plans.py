"""Plan shape guards: pushdown, pruning and single reads of the fix table."""

from __future__ import annotations

from gridtrail.plans import trips as trip_jobs


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_fix_filter_and_pruning_reach_the_scan(spark, small_tables):
    plan = trip_jobs.trip_length(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(ts), IsNotNull(lat)" in plan
    assert "recv_ts" not in plan


def test_profiles_read_the_fixes_once(spark, small_tables):
    for job in (trip_jobs.length_histogram, trip_jobs.length_count_histogram, trip_jobs.length_bands):
        plan = _final_plan(job(spark, small_tables))
        final = plan.split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1, job.__name__


def test_trip_ranks_reuse_the_fix_shuffle(spark, small_tables):
    plan = _final_plan(trip_jobs.ping_time_order(spark, small_tables))
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1
