"""Simulate executor loss by deleting shuffle files while a job is running."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

POLL_SECONDS = 0.002


def _register_block_manager(spark_env) -> None:
    """Re-register the block manager after Spark marks its executor as lost on a fetch failure.

    A local session cannot recover its only executor automatically. Without this, it would fail to
    fetch large task results and would never clean up broadcasts.
    """
    block_manager = spark_env.blockManager()
    memory_manager = spark_env.memoryManager()
    endpoint_field = block_manager.getClass().getDeclaredField("storageEndpoint")
    endpoint_field.setAccessible(True)
    block_manager.master().registerBlockManager(
        block_manager.blockManagerId(),
        block_manager.diskBlockManager().localDirsString(),
        memory_manager.maxOnHeapStorageMemory(),
        memory_manager.maxOffHeapStorageMemory(),
        endpoint_field.get(block_manager),
        False,
    )


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each new shuffle's files once, on completion, and assert that a stage was retried."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stop_event = Event()
    spark_env = sc._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    shuffle_manager = spark_env.shuffleManager()

    def get_shuffle_ids() -> set[int]:
        return set(
            map(
                int, map_output_tracker.shuffleStatuses().keySet().mkString(" ").split()
            )
        )

    def delete_completed_shuffles(excluded_ids: set[int]) -> None:
        while not stop_event.wait(POLL_SECONDS):
            for shuffle_id in get_shuffle_ids() - excluded_ids:
                missing_partitions = map_output_tracker.findMissingPartitions(
                    shuffle_id
                )
                if (
                    missing_partitions.isDefined()
                    and missing_partitions.get().isEmpty()
                ):
                    shuffle_manager.unregisterShuffle(shuffle_id)
                    excluded_ids.add(shuffle_id)

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    with ThreadPoolExecutor(1) as pool:
        deletion_future = pool.submit(delete_completed_shuffles, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
            sc.setLocalProperty("spark.jobGroup.id", None)
            _register_block_manager(spark_env)
        deletion_future.result()

    status_tracker = sc.statusTracker()
    jobs = filter(
        None,
        map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group_id)),
    )
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "No stage was run again."
