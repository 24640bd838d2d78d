"""Parallelize long test runs across processes, since one Spark session uses few cores on small inputs.

Each worker collects the same tests, claims test files one at a time and writes its reports to disk. The controller
process runs no tests itself and replays the workers' reports as its own.
"""

import json
import os
import subprocess
import sys
import tempfile
from itertools import chain, groupby, pairwise
from pathlib import Path

import pytest

N_PROCESSES = int(os.environ.get("TEST_PROCESSES", 3))

# Set only for workers: the path of the worker's report file. Claim marker files go in the same directory.
REPORTS_ENV_VAR = "TEST_HELPER_REPORTS"


class ParallelRunPlugin:
    """Pytest plugin used by both the controller and the worker processes."""

    def __init__(self, config):
        self.config = config
        self.reports = (
            Path(os.environ[REPORTS_ENV_VAR]) if REPORTS_ENV_VAR in os.environ else None
        )

    def pytest_runtestloop(self, session):
        items_by_file = [
            list(items) for _, items in groupby(session.items, lambda item: item.path)
        ]
        if self.reports:
            return self._help(session, items_by_file)
        options = self.config.option
        if 1 < N_PROCESSES < len(items_by_file) and not (
            session.testsfailed or options.collectonly or options.usepdb
        ):
            return self._lead(session)
        return None

    def pytest_runtest_logreport(self, report):
        if self.reports:
            data = self.config.hook.pytest_report_to_serializable(
                config=self.config, report=report
            )
            with self.reports.open("a") as report_file:
                print(json.dumps(data), file=report_file)

    def _lead(self, session):
        run_dir = Path(tempfile.mkdtemp(prefix="tests-"))
        invocation = self.config.invocation_params

        def start_worker(worker_id):
            command = [
                sys.executable,
                "-m",
                "pytest",
                *invocation.args,
                f"--basetemp={run_dir}/{worker_id}",
            ]
            env = os.environ | {REPORTS_ENV_VAR: f"{run_dir}/{worker_id}.jsonl"}
            with open(f"{run_dir}/{worker_id}.log", "w") as log:
                return subprocess.Popen(
                    command, cwd=invocation.dir, env=env, stdout=log, stderr=log
                )

        for worker in [start_worker(worker_id) for worker_id in range(N_PROCESSES)]:
            worker.wait()
        unfinished = {item.nodeid for item in session.items}
        for line in chain.from_iterable(
            path.read_text().splitlines() for path in sorted(run_dir.glob("*.jsonl"))
        ):
            report = self.config.hook.pytest_report_from_serializable(
                config=self.config, data=json.loads(line)
            )
            self.config.hook.pytest_runtest_logreport(report=report)
            if report.when == "teardown":
                unfinished.discard(report.nodeid)
        if unfinished and not session.testsfailed:
            pytest.exit(
                f"{len(unfinished)} tests didn't finish; see {run_dir}",
                pytest.ExitCode.TESTS_FAILED,
            )
        return True

    def _help(self, session, items_by_file):
        claimed = (
            items
            for file_index, items in enumerate(reversed(items_by_file))
            if self._claim(file_index)
        )
        for item, next_item in pairwise(chain(chain.from_iterable(claimed), [None])):
            self.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
            if session.shouldfail or session.shouldstop:
                break
        return True

    def _claim(self, file_index):
        try:
            self.reports.with_name(f"claim-{file_index}").touch(exist_ok=False)
        except FileExistsError:
            return False
        return True
