"""Log and save human-readable summaries whose size does not grow with the input data."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame

from sunwake.sources.storage import save_csv

log = logging.getLogger(__name__)

LOGGED_ROWS = 40


def _log_table(title: str, table: pa.Table) -> None:
    log.info(
        "%s\n%s", title, table.to_pandas().to_string(index=False, max_rows=LOGGED_ROWS)
    )


def log_warnings(issues: DataFrame, message: str, table_path: str) -> None:
    """Log a warning per row, up to ``LOGGED_ROWS``, and refer to ``table_path`` if truncated."""
    first_rows = issues.take(LOGGED_ROWS + 1)
    for row in first_rows[:LOGGED_ROWS]:
        log.warning(message, *row)
    if len(first_rows) > LOGGED_ROWS:
        log.warning(
            "There are %d such cases in all; see %s", issues.count(), table_path
        )


def report(summary: DataFrame, title: str, output_dir: str | None = None) -> DataFrame:
    """Log a summary and optionally save it as a single CSV file under ``<output_dir>/<title>``.

    The summary is computed once. The returned DataFrame holds the collected rows in the same order.
    """
    table = summary.toArrow()
    _log_table(title, table)
    collected_df = summary.sparkSession.createDataFrame(table, summary.schema)
    if output_dir is not None:
        save_csv(collected_df.coalesce(1), f"{output_dir}/{title}")
    return collected_df
