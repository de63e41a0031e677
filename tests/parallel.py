"""Run test modules in parallel worker processes, each with its own Spark session.

Jobs on tiny tables are dominated by single-threaded query planning, so one session leaves most
cores idle. ``TEST_WORKERS`` sets the number of workers; with 1, pytest runs serially as usual.
"""

import multiprocessing
import os
import sys
import warnings
from itertools import chain, groupby, pairwise
from multiprocessing.connection import wait

import pytest

_FORK_CONTEXT = multiprocessing.get_context("fork")


class _ReportForwarder:
    def __init__(self, config, pipe):
        self.config, self.pipe = config, pipe

    def pytest_runtest_logreport(self, report):
        config = self.config
        self.pipe.send(
            config.hook.pytest_report_to_serializable(config=config, report=report)
        )


def run_tests_in_parallel(session) -> bool | None:
    """Run all collected tests in workers and report the results in the parent process.

    Return ``None`` to fall back to pytest's default test loop.
    """
    config = session.config
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    n_workers = min(
        int(os.environ.get("TEST_WORKERS", min(os.cpu_count() // 2, 4))), len(modules)
    )
    if (
        n_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None

    queue = _FORK_CONTEXT.SimpleQueue()
    workers = {}
    n_finished = 0
    modules.sort(key=len, reverse=True)
    for module_index in [*range(len(modules)), *[None] * n_workers]:
        queue.put(module_index)
    config._tmp_path_factory.getbasetemp()
    sys.stdout.flush()
    for _ in range(n_workers):
        reader, writer = _FORK_CONTEXT.Pipe(duplex=False)
        workers[reader] = _FORK_CONTEXT.Process(
            target=_run_worker, args=(config, modules, queue, writer)
        )
        # Forking is safe: Spark has not started, so the only other threads are idle library pools.
        with warnings.catch_warnings(action="ignore", category=DeprecationWarning):
            workers[reader].start()
        writer.close()
    try:
        while workers and not session.shouldfail:
            reader = wait(workers)[0]
            try:
                data = reader.recv()
            except EOFError:
                workers.pop(reader).join()
                continue
            report = config.hook.pytest_report_from_serializable(
                config=config, data=data
            )
            config.hook.pytest_runtest_logreport(report=report)
            n_finished += report.when == "teardown"
    finally:
        for worker in workers.values():
            worker.terminate()
    if n_finished < len(session.items):
        raise session.Failed(session.shouldfail or "a test process ended early")
    return True


def _run_worker(config, modules: list[list[pytest.Item]], queue, pipe) -> None:
    plugin_manager = config.pluginmanager
    plugin_manager.register(_ReportForwarder(config, pipe))
    # Silence the worker's stdout and restart capturing so it gets its own capture files.
    plugin_manager.getplugin("capturemanager").stop_global_capturing()
    os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
    plugin_manager.getplugin("capturemanager").start_global_capturing()
    items = (
        item for module_index in iter(queue.get, None) for item in modules[module_index]
    )
    for item, next_item in pairwise(chain(items, [None])):
        config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
