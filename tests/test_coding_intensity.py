"""Tests for the physical plans used to fit provider effects."""

from riskloom.analytics.coding_intensity import fit_provider_effects
from riskloom.sources.scratch import Scratch
from tests.test_scalability import get_physical_plan


def test_fit_does_not_broadcast_member_or_provider_effects(spark, monkeypatch):
    original_store, plans = Scratch.store, []

    def store_spy(scratch, df, *args):
        df.collect()
        plans.append(get_physical_plan(df))
        return original_store(scratch, df, *args)

    monkeypatch.setattr(Scratch, "store", store_spy)
    member_key_exprs = (
        "string(id % 7) AS person_id",
        "'plan' AS payer",
        "'feed' AS data_source",
    )
    fit_provider_effects(
        spark.range(100).selectExpr(
            *member_key_exprs, "string(id % 2) AS rendering_npi", "id % 4 AS hccs"
        )
    )
    assert any("probe_image" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
