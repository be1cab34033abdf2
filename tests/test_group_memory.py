"""Task memory for per-group model fitting stays bounded as the data grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.functions import col

from panelwright.models import cells, grouped
from panelwright.models.blocks import local_total
from panelwright.models.estimators import fit_logit
from tests.support import bag


def fit_groups_within_limits(spark, group_sizes, most_rows, most_groups):
    """Fit groups of the given sizes, failing if a task's batch exceeds the row or group limit."""

    def fit_with_limit_checks(design):
        if TaskContext.get():
            assert design.totals.n_rows.sum() <= most_rows
            assert len(design.totals.n_rows) <= most_groups
        return fit_logit(design)

    rng = np.random.default_rng(0)
    keys = np.repeat(np.arange(len(group_sizes)), group_sizes)
    x, y = rng.random((2, len(keys)))
    df = spark.createDataFrame(pa.table({"key": keys, "x": x, "y": y}))
    with cells.collapse(df, ["x"], col("y") > 0.5, keys=["key"]) as collapsed:
        fits_df = grouped.fit_by_group(
            collapsed, "key", ["x"], {"activation": [fit_with_limit_checks]}
        )
    assert bag(fits_df.where("term = 'x'").select("key", "n_obs")) == bag(
        enumerate(group_sizes)
    )


def test_task_fits_partition_in_batches_excluding_large_groups(spark, monkeypatch):
    monkeypatch.setattr(cells, "parallelism", lambda _: 1)
    monkeypatch.setattr(grouped, "BATCH_CELLS", 500, raising=False)
    fit_groups_within_limits(spark, [3000, *[400] * 10], most_rows=1000, most_groups=10)


def test_rebatching_does_not_split_groups(monkeypatch):
    monkeypatch.setattr(grouped, "BATCH_CELLS", 3)
    input_batches = (
        pa.record_batch({"key": list(keys)}) for keys in ("aab", "b", "bcd", "ef", "f")
    )
    batches = [
        "".join(batch["key"].to_pylist())
        for batch in grouped._rebatch_by_group(input_batches)
    ]
    assert batches == ["aabbb", "cde", "ff"]


def test_many_tiny_groups_are_fitted_in_batches(spark, monkeypatch):
    monkeypatch.setattr(grouped, "BATCH_GROUPS", 50, raising=False)
    fit_groups_within_limits(spark, [5] * 200, most_rows=1000, most_groups=50)


def test_local_total_does_not_retain_all_partial_sums():
    tracemalloc.start()
    [total] = local_total(range(100), lambda block: [np.full(100_000, block)])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(total) == {4950} and peak_bytes < 5 * total.nbytes
