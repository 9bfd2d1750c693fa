import pytest

from kitstock import DEFAULT_RULES, Rules
from kitstock.plans.staged_refresh import StagedRefresh
from kitstock.sources.inputs import Inputs
from kitstock.sources.store import Store
from tests import worked_example
from tests.support import Stopped, assert_rows_equal, collect_rows, stop_before_commit


def test_resume_rebuilds_uncommitted_stage_and_skips_completed_stages(
    spark, shop, tmp_path
):
    inputs = Inputs(spark, shop)
    first_run = StagedRefresh.start(
        inputs, Store(spark, str(tmp_path)), Rules(escrow_quantity=2)
    )
    with stop_before_commit("kit_buildable"), pytest.raises(Stopped):
        first_run.finish()

    store = Store(spark, str(tmp_path))
    assert StagedRefresh.unfinished(store) == [first_run.run_id]
    resumed_run = StagedRefresh.resume(inputs, store, first_run.run_id)
    assert resumed_run.run_through("stacked_inventory") == [
        "kit_buildable",
        "stacked_inventory",
    ]
    assert [count for _, _, count in sorted(collect_rows(resumed_run.finish()))] == [
        16,
        14,
        8,
        8,
        8,
        8,
        22,
        22,
        14,
        14,
    ]
    assert store.folder.names() == ["channel_feed", "sku_inventory", "stage_report"]
    assert_rows_equal(
        store.read("channel_feed"),
        [(*row[:3], 2) for row in worked_example.EXPECTED_FEED],
    )


def test_new_run_does_not_reuse_stages_from_previous_run(spark, shop, tmp_path):
    inputs = Inputs(spark, shop)
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        run = StagedRefresh.start(inputs, store, DEFAULT_RULES)
        assert run.run_through("active_inventory") == ["active_inventory"]


@pytest.mark.parametrize("run_id", ["staging-of-somebody-else", "..", ""])
def test_resume_rejects_folder_not_created_by_a_run(spark, shop, tmp_path, run_id):
    (tmp_path / "staging-of-somebody-else").mkdir()
    with pytest.raises(ValueError, match="No unfinished run"):
        StagedRefresh.resume(Inputs(spark, shop), Store(spark, str(tmp_path)), run_id)
