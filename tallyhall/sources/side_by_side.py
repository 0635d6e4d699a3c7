"""Write several tables concurrently while committing them in a fixed order.

Failure recovery depends on the order in which a job's tables are committed. Writing them sequentially would leave the
cluster idle, especially in small streaming micro-batches. Only the commit, which is a rename, has to run in order.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_previous_step: ContextVar[Future | None] = ContextVar("step_before", default=None)


def write_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run the Spark jobs of all ``steps`` concurrently. Each step commits only after all earlier steps have succeeded.

    A step may therefore read a table that a later step writes, and sees it unchanged, but must not access one that an
    earlier step writes. Blocks until all steps finish. If several fail, the earliest step's error is raised.
    """
    last_future = _previous_step.get()
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            # Each step inherits the caller's job group, so that stopping a stream cancels its jobs too.
            last_future = pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(_run_step),
                step,
                last_future,
            )
    last_future.result()


def wait_for_turn() -> None:
    """When called inside a step, block until all earlier steps finish and propagate any error they raised."""
    if previous_future := _previous_step.get():
        previous_future.result()


def _run_step(step: Callable[[], None], before: Future | None) -> None:
    _previous_step.set(before)
    try:
        step()
    finally:
        wait_for_turn()
