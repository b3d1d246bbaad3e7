"""Queries that mine the labeled archive for association rules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sunwake.jobs.merge import merge
from sunwake.jobs.mine import mine_rules
from sunwake.jobs.workspace import Workspace
from sunwake.operators.rules import (
    BINNED_MEASURES,
    Transactions,
    confidence_histogram,
    top_rules,
    with_items,
)
from sunwake.plans.inputs import load_archive, load_wind_readings, load_flare_reports
from sunwake.sources.feeds import distinct_readings

log = logging.getLogger(__name__)


def discretize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize each sample's wind conditions and flare class into a seven-item transaction."""
    samples = with_items(load_archive(spark, data_dir)).select("sample_id", "items")
    log.info(
        "Dropping %d samples with a value in no bin",
        samples.where("items IS NULL").count(),
    )
    return samples.where("items IS NOT NULL")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of up to four items with at least 1% support."""
    return Transactions(load_archive(spark, data_dir)).itemsets()


def all_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rules that meet the minimum confidence, with consequents of any size."""
    return Transactions(load_archive(spark, data_dir)).rules().drop("zhang_metric")


def mine_flare_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine, save and return the rules that predict flare activity from wind conditions."""
    return mine_rules(load_archive(spark, data_dir), Workspace.at(spark, output))


def top_flare_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten flare rules with the highest lift."""
    return top_rules(Transactions(load_archive(spark, data_dir)).flare_rules())


def rule_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the flare rules' confidence values."""
    return confidence_histogram(
        Transactions(load_archive(spark, data_dir)).flare_rules()
    )


def verify_rules_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive's flare rules against the live feed's readings and flare reports."""
    rules = Transactions(load_archive(spark, data_dir)).flare_rules()
    rules = rules.withColumnsRenamed(
        {name: f"archive_{name}" for name in ("confidence", "lift")}
    )
    readings = distinct_readings(load_wind_readings(spark, data_dir), BINNED_MEASURES)
    evaluated_rules = Transactions(
        merge(readings, load_flare_reports(spark, data_dir))
    ).verify(rules)
    metrics = ("support", "confidence", "lift")
    return evaluated_rules.withColumnsRenamed(
        {name: f"feed_{name}" for name in metrics}
    )
