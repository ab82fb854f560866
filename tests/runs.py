"""Helpers for running jobs concurrently, since a single job on small tables leaves cores idle."""

import inspect
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest

from tests.gyms import Gym
from turnstile.sources.database import Database


@dataclass(frozen=True)
class Run:
    """A completed job run, with its output rows and the resulting database state."""

    job: Callable
    gym: Gym
    result: pa.Table
    db: Database


def run_job(spark, job: Callable, gym: Gym, out_dir: Path, **options) -> Run:
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    result = job(spark, gym.folder, **options).toArrow()
    return Run(job, gym, result, Database(spark, gym.folder, out_dir))


def run_concurrently(func: Callable, items: Iterable) -> dict[object, Future]:
    """Call ``func`` on each item in a thread pool. Errors are raised by ``Future.result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in items}


def parametrize_job_runs(*jobs: Callable):
    """Parametrize the ``run`` fixture with each job, run on the sample and messy datasets."""
    return pytest.mark.parametrize("run", jobs, indirect=True)
