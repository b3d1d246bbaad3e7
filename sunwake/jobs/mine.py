"""Mine and save association rules from wind conditions to flare activity."""

import logging

from pyspark.sql import DataFrame

from sunwake.jobs.workspace import Workspace
from sunwake.operators.rules import (
    RuleThresholds,
    Transactions,
    confidence_histogram,
    order_by_lift,
    top_rules,
)
from sunwake.session import run_concurrently

log = logging.getLogger(__name__)


def mine_rules(
    samples: DataFrame, workspace: Workspace, thresholds: RuleThresholds | None = None
) -> DataFrame:
    """Save and return the flare rules sorted by descending lift, and save their summary reports."""
    transactions = Transactions(samples, thresholds)
    rules = workspace.report(
        "flare_rules", transactions.flare_rules().orderBy(*order_by_lift())
    )
    itemset_count, rule_count, *_ = run_concurrently(
        workspace.spark,
        transactions.itemsets().count,
        rules.count,
        lambda: workspace.report("top_flare_rules", top_rules(rules)),
        lambda: workspace.report("rule_confidences", confidence_histogram(rules)),
    )
    log.info(
        "Mined %d samples after dropping %d: %d frequent itemsets, %d flare rules",
        transactions.kept_rows,
        transactions.dropped_rows,
        itemset_count,
        rule_count,
    )
    return rules
