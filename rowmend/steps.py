"""Run a job's independent steps concurrently, so that no step waits on another's straggler tasks."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 8


class StepFailed(RuntimeError):
    """Raised when a step fails, chained from the original error. Outputs of ``completed`` steps are not rolled back."""

    def __init__(self, step: str, completed: Sequence[str]) -> None:
        super().__init__(
            f"step '{step}' failed; completed: {', '.join(completed) or 'none'}"
        )
        self.step = step
        self.completed = tuple(completed)


def run_steps(
    spark: SparkSession, *stages: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run stages sequentially and each stage's steps concurrently, and return the results by step name.

    If a step fails, the other steps in its stage finish, later stages are skipped and ``StepFailed`` is raised.
    """
    results: dict[str, Result] = {}
    for stage in stages:
        with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
            # Each step inherits its own copy of the caller's job group, so cancelling the group cancels the steps.
            futures = {
                name: pool.submit(inheritable_thread_target(spark)(step))
                for name, step in stage.items()
            }
        results |= {
            name: future.result()
            for name, future in futures.items()
            if not future.exception()
        }
        for name, future in futures.items():
            if error := future.exception():
                raise StepFailed(name, list(results)) from error
    return results
