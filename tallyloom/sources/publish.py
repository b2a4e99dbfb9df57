"""Publish named reports to file and database sinks."""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from tallyloom.concurrency import map_concurrently, run_concurrently
from tallyloom.sources.database import Database
from tallyloom.sources.files import FileFormat
from tallyloom.sources.workspace import JobFolder

log = logging.getLogger(__name__)


def publish(
    reports: Mapping[str, DataFrame],
    names: Iterable[str],
    folder: JobFolder,
    file_format: FileFormat | None,
    database: Database | None,
) -> dict[str, int]:
    """Write the named reports to each configured sink and return their row counts.

    Unknown report names are skipped with a warning. Each sink re-evaluates the reports, so
    materialize them first.
    """
    available_names = []
    for name in names:
        if name in reports:
            available_names.append(name)
        else:
            log.warning("%s: there is no report %s, so it is skipped", folder.job, name)

    def write_files_and_count(name: str) -> int:
        if file_format:
            file_format.write(reports[name], folder.path(name))
        return reports[name].count()

    def write_tables() -> None:
        # Write sequentially because concurrent DDL can deadlock the database catalog.
        for name in available_names if database else ():
            database.write(reports[name], name)

    row_counts, _ = run_concurrently(
        folder.spark,
        lambda: map_concurrently(folder.spark, write_files_and_count, available_names),
        write_tables,
    )
    return dict(zip(available_names, row_counts))


def store_analyses(
    folder: JobFolder, analyses: Mapping[str, Callable[[], DataFrame]], result: str
) -> DataFrame:
    """Run and save each analysis under its name, and return the one named by ``result``.

    Failures are logged and listed in the run report without stopping the other analyses.
    Only an error from ``result`` is re-raised, after the others have been saved.
    """

    def try_store_analysis(name: str) -> DataFrame | Exception:
        try:
            return folder.store(name, analyses[name]())
        except Exception as error:
            log.exception("%s: analysis %s failed", folder.job, name)
            return error

    outcomes = dict(
        zip(analyses, map_concurrently(folder.spark, try_store_analysis, analyses))
    )
    failed = {
        name: str(error)
        for name, error in outcomes.items()
        if isinstance(error, Exception)
    }
    folder.report(
        stored=[name for name in outcomes if name not in failed], failed=failed
    )
    if result in failed:
        raise outcomes[result]
    return outcomes[result]
