"""Plan shape: no Python evaluation and no nested-loop joins over large inputs."""

from __future__ import annotations

import contextlib
import io

import pytest

from lendstar.plans import incremental, refresh

LARGE = {
    "staging_load": refresh.staging_load,
    "application_fact": refresh.application_fact,
    "application_360": refresh.application_360,
    "risk_band_performance": refresh.risk_band_performance,
    "daily_kpis": refresh.daily_kpis,
    "fraud_monitoring": refresh.fraud_monitoring,
    "model_training_dataset": refresh.model_training_dataset,
    "kpis_by_employment_type": refresh.kpis_by_employment_type,
    "incremental_batch_load": incremental.incremental_batch_load,
}


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LARGE))
def test_fact_sized_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = physical_plan(LARGE[name](spark, small_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_marts_push_filters_and_prune_columns(spark, small_dir):
    plan = physical_plan(refresh.raw_profile(spark, small_dir))
    assert "ReadSchema: struct<application_id:string,application_date:string,ingested_at:timestamp_ntz>" in plan
