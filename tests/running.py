"""Helpers for running CLI commands, instrumenting their steps and simulating mid-job cluster failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from callweave import cli
from callweave.sources import folders


def run(command: str, *flags: str, **options: object) -> None:
    """Run a CLI command in the test Spark session."""
    cli.main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def build_source_options(tables_dir: str, *names: str) -> dict[str, str]:
    """Build the CLI options that point to the given raw tables in ``tables_dir``."""
    table_names = {
        "relation": "phone_relations",
        "flagged": "flagged_phones",
        "calls": "call_records",
    }
    return {
        name: f"{tables_dir}/{table_names.get(name, name)}.parquet" for name in names
    }


@contextmanager
def stopped_after(n_writes: int) -> Iterator[None]:
    """Inject a failure right after ``n_writes`` completed writes and assert that the block raises it."""
    mark_finished = folders.mark_finished
    write_counter = count(1)

    def mark_finished_then_fail(*args: object) -> None:
        mark_finished(*args)
        if next(write_counter) >= n_writes:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(folders, "mark_finished", mark_finished_then_fail)
        yield


@contextmanager
def recorded(owner: object, name: str) -> Iterator[list]:
    """Spy on a function of a module or class, recording its return values while the block runs."""
    original, results = getattr(owner, name), []

    def record_result(*args: object, **kwargs: object) -> object:
        results.append(original(*args, **kwargs))
        return results[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, record_result)
        yield results


def get_total_io_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write, disk spill and output bytes of a local session."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    metric_names = "shuffleBytesWritten", "diskBytesSpilled", "bytesWritten"
    return sum(
        executor_source.metricRegistry().counter(name).getCount()
        for name in metric_names
    )
