import os
from functools import partial
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rooftree.runtime import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    scratch_space,
    get_shared_folder,
    written,
)


def _get_input_folder(rows):
    return os.path.dirname(urlparse(rows.inputFiles()[0]).path)


def test_intermediate_results_are_written_to_configured_checkpoint_dir(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(CHECKPOINT_SETTING, str(tmp_path))
    assert _get_input_folder(written(spark.range(3))).startswith(str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_session)


def test_scratch_space_cleans_up_only_its_own_intermediate_results(spark):
    outside_folder = _get_input_folder(written(spark.range(3)))
    with scratch_space(spark):
        scratch_folders = list(
            map(
                _get_input_folder,
                [
                    written(spark.range(3)),
                    *run_in_parallel(spark, partial(written, spark.range(3))),
                ],
            )
        )
        assert all(map(os.path.exists, scratch_folders))
    assert os.path.exists(outside_folder) and not any(
        map(os.path.exists, scratch_folders)
    )


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
