"""Shared pieces of the crash analyses: results, storing and loading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from crashlens.session import new_run_dir
from crashlens.sources.tables import CrashTables


@dataclass
class Analysis:
    """An analysis result: ``answer`` is what the question asks for, ``stored``
    is the frame the batch report stores for it (detail rows for the coded
    count analyses, the answer itself otherwise).  ``order`` is the order it is
    stored in, if any.  ``detail`` marks stored rows that grow with the input."""

    answer: DataFrame
    stored: DataFrame
    order: list[Column] | None = None
    detail: bool = False


def tables(spark: SparkSession, data_dir: str) -> CrashTables:
    """The crash tables of a folder of Parquet tables."""
    return CrashTables(spark, data_dir)


def store(spark: SparkSession, name: str, df: DataFrame, file_format: str = "parquet") -> str:
    """Write ``df`` to a new folder for this run of job ``name``, in parallel.

    Returns the folder.  Each run gets its own folder, so no earlier result is
    ever removed.
    """
    path = new_run_dir(spark, name)
    writer = df.write.mode("errorifexists").format(file_format)
    writer.save(path)
    return path


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads and return their results in order.

    Spark schedules jobs submitted from several threads side by side, so small
    independent writes share the executors instead of waiting for each other.
    The first error is raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if max_workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
