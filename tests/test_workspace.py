"""Test that intermediate results are written to the session's configured shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyframe.workspace import (
    CHECKPOINT_SETTING,
    cached,
    materialize,
    new_scratch_path,
    run_concurrently,
    get_shared_root,
)


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    root = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(root.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(root.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(new_scratch_path(spark, "trial")).parent == root


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(mock_spark)


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        df.count() / 0
    assert not df.is_cached


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
