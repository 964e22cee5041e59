"""What all jobs have in common."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

from pyspark import inheritable_thread_target

from lossbook.sources.scratch import scratch_scope
from lossbook.sources.warehouse import Warehouse

log = logging.getLogger("lossbook")

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")
_Job = Callable[Concatenate[Warehouse, _Arguments], _Result]


def job(work: _Job[_Arguments, _Result]) -> _Job[_Arguments, _Result]:
    """Log a job's start, outcome and duration, and remove its intermediate results when it ends."""

    @wraps(work)
    def run(
        warehouse: Warehouse, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> _Result:
        started, outcome = time.monotonic(), "failed"
        log.info("%s started", work.__name__)
        try:
            with scratch_scope(warehouse.spark):
                result = work(warehouse, *args, **kwargs)
            outcome = "finished"
            return result
        finally:
            log.info(
                "%s %s after %.1f s", work.__name__, outcome, time.monotonic() - started
            )

    return run


@contextmanager
def alongside(warehouse: Warehouse, work: Callable[[], None]) -> Iterator[None]:
    """Do independent work while the block runs, so that neither leaves the cluster idle.

    The block ends when both are done, and fails if either does.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        side = pool.submit(
            copy_context().run, inheritable_thread_target(warehouse.spark)(work)
        )
        yield
        side.result()
