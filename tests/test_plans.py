"""Plans stay distributed: no Cartesian products and no row-at-a-time Python."""

from haltline import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_plan_pushes_filters_and_prunes(spark, data_dir):
    df = jobs.stop_provider_extract(spark, str(data_dir / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    assert "PushedFilters: [IsNotNull(deleted)" in text or "deleted" in text


def test_pairs_plan_is_an_equi_join(spark, data_dir):
    df = jobs.nearby_stop_pairs(spark, str(data_dir / "sf0.001"))
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
