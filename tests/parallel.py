"""Run test modules in parallel processes, each with its own Spark session, since one process leaves most cores idle.

Set ``TEST_WORKERS=1`` to run everything in the main process, which is required when using a debugger.
"""

from __future__ import annotations

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, as_completed
from itertools import groupby, zip_longest
from typing import Any

import pytest
from _pytest.runner import runtestprotocol

MAX_WORKERS = 4

# Populated before forking so that workers inherit the collected tests.
_modules: list[list[pytest.Item]] = []


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    config = session.config
    _modules[:] = sorted(
        (list(items) for _, items in groupby(session.items, lambda item: item.path)),
        key=len,
    )[::-1]
    num_workers = min(
        int(
            os.environ.get("TEST_WORKERS")
            or min(MAX_WORKERS, (os.cpu_count() or 1) // 2)
        ),
        len(_modules),
    )
    can_fork = "fork" in multiprocessing.get_all_start_methods()
    if (
        num_workers < 2
        or not can_fork
        or config.option.collectonly
        or session.testsfailed
    ):
        return None
    with ProcessPoolExecutor(
        num_workers,
        multiprocessing.get_context("fork"),
        _restart_global_capture,
        (config,),
    ) as pool:
        for future in as_completed(
            [pool.submit(_run_module, index) for index in range(len(_modules))]
        ):
            for data in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=data
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True


def _restart_global_capture(config: pytest.Config) -> None:
    if capture_manager := config.pluginmanager.get_plugin("capturemanager"):
        capture_manager.stop_global_capturing()
        capture_manager.start_global_capturing()
        capture_manager.suspend_global_capture()


def _run_module(number: int) -> list[dict[str, Any]]:
    items = _modules[number]
    return [
        item.config.hook.pytest_report_to_serializable(
            config=item.config, report=report
        )
        for item, next_item in zip_longest(items, items[1:])
        for report in runtestprotocol(item, log=False, nextitem=next_item)
    ]
