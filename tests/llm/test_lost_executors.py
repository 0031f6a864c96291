"""Verify that operators that shuffle return the same rows when executor loss forces partial recomputation."""

import pytest

from tests.support.compare import assert_rows, job_name
from threadmill.llm import jobs

JOBS = [
    jobs.line_dedup,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.approximate_neighbours,
    jobs.exact_neighbours,
]


class ExecutorLossSimulator:
    """Simulates executor loss by dropping cached blocks and the first map output of each new shuffle."""

    def __init__(self, spark):
        self.context = spark.sparkContext._jsc
        self.n_lost = 0
        self.first_shuffle = self.context.sc().newShuffleId()

    def after(self, df):
        """Materialize ``df``, then drop cached blocks and map outputs so the next action must recompute them."""
        df._jdf.queryExecution().toRdd().count()
        for cached_rdd in self.context.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        env = self.context.sc().env()
        next_shuffle_id = self.context.sc().newShuffleId()
        tracker = env.mapOutputTracker()
        block_manager_id = env.blockManager().shuffleServerId()
        for shuffle_id in range(self.first_shuffle, next_shuffle_id):
            if n_outputs := tracker.getNumAvailableOutputs(shuffle_id):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isDefined():
                    status.get().removeMapOutput(0, block_manager_id)
                    self.n_lost += n_outputs - status.get().numAvailableMapOutputs()
        self.first_shuffle = next_shuffle_id
        return df


@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_executor_loss_before_each_checkpoint_does_not_affect_results(
    spark, corpus, monkeypatch, job
):
    baseline_df = job(spark, corpus.folder)
    expected = baseline_df.collect()
    original_checkpoint = type(baseline_df).checkpoint
    simulator = ExecutorLossSimulator(spark)
    monkeypatch.setattr(
        type(baseline_df),
        "checkpoint",
        lambda df: original_checkpoint(simulator.after(df)),
    )
    assert_rows(simulator.after(job(spark, corpus.folder)), expected)
    assert simulator.n_lost
