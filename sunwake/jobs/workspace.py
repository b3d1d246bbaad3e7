"""Storage layout for the tables, reports and models written by jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sunwake.sources.reports import report
from sunwake.sources.storage import new_folder, read_table

log = logging.getLogger(__name__)

# Each step writes its own table and never overwrites its input, so any step can be rerun.
LOADED_WIND = "wind_loaded"
CLEANED_WIND = "wind_cleaned"
FLARES = "flares"
MERGED = "wind_with_flares"
WAREHOUSE = "warehouse"


@dataclass(frozen=True)
class Workspace:
    """The root output folder of a run. It must be on storage shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_path: str | None = None) -> Workspace:
        """The workspace in ``output``, or else a new one under ``spark.checkpoint.dir``."""
        root = output_path or new_folder(spark, "output")
        log.info("Saving to %s", root)
        return cls(spark, root)

    def table(self, name: str) -> str:
        """Return the path of a Parquet table."""
        return f"{self.root}/tables/{name}"

    def csv(self, name: str) -> str:
        """Return the path of a table's CSV export."""
        return f"{self.root}/csv/{name}"

    def model(self, name: str) -> str:
        """Return the path of a model's folder."""
        return f"{self.root}/models/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a saved table, raising an error if it is missing or incomplete."""
        return read_table(self.spark, self.table(name))

    def report(self, title: str, summary_df: DataFrame) -> DataFrame:
        """Log a summary of bounded size, save it as CSV under ``reports``, and return it."""
        return report(summary_df, title, f"{self.root}/reports")
