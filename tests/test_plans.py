"""Plan shape: no Python row UDFs, no pairing of every row with every row, pushed filters."""

from quayside.plans import geo_jobs, message_jobs, vessel_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_vessel_jobs_stay_in_the_jvm_and_never_pair_all_rows(spark, small_dir):
    for job in (vessel_jobs.fleet_pictures_by_request_job, vessel_jobs.eta_boards_by_request_job,
                vessel_jobs.fleet_picture_job, message_jobs.positions_with_movements_job,
                geo_jobs.zone_overlay_job, geo_jobs.anchorage_roster_job):
        text = plan_text(job(spark, small_dir))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text, (job.__name__, bad)


def test_feed_filter_and_columns_reach_the_parquet_scan(spark, small_dir):
    text = plan_text(vessel_jobs.read_positions_job(spark, small_dir))
    pushed = text[text.index("PushedFilters: ["):].split("]")[0]
    assert "EqualTo(feed,authority_position)" in pushed and "EqualTo(status,200)" in pushed
    assert "ReadSchema: struct<seq:bigint,feed:string,status:int,body:string,received_at:timestamp>" in text
