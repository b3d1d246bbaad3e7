"""Cluster samples into solar-wind regimes, and save the model and cluster profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunwake.jobs.workspace import Workspace
from sunwake.learning import regimes
from sunwake.learning.components import PrincipalComponents
from sunwake.learning.kmeans import KMeansSettings
from sunwake.schema import LABEL
from sunwake.session import run_concurrently
from sunwake.sources.storage import save_table

REGIME_MODEL = "regimes"
REGIME_MAP = "regime_map"


def discover_regimes(
    samples: DataFrame,
    id_columns: Sequence[str],
    workspace: Workspace,
    *,
    counts: Sequence[int] = regimes.REGIME_COUNTS,
    settings: KMeansSettings | None = None,
) -> DataFrame:
    """Choose the number of regimes, save the model and its reports, and label every sample."""
    feature_space = regimes.RegimeFeatureSpace.of(samples, id_columns, settings)
    scores, model = feature_space.sweep(counts)

    def save_pca_projection() -> DataFrame:
        pca = PrincipalComponents.fit(feature_space.rows, feature_space.scaling)
        workspace.report("regime_map_axes", pca.loadings(workspace.spark))
        projected_df = model.place_on_map(feature_space.rows, pca)
        added_columns = projected_df.drop(*feature_space.rows.columns).columns
        return save_table(
            projected_df.select(*id_columns, *added_columns),
            workspace.table(REGIME_MAP),
        )

    def save_regime_reports() -> None:
        clustered_df = model.assign(feature_space.rows)
        profiles = workspace.report(
            "regime_profiles", regimes.compute_regime_profiles(clustered_df)
        )
        workspace.report("regime_radar", regimes.build_radar_profiles(profiles))
        if LABEL in clustered_df.columns:
            workspace.report(
                "regime_flare_rates", regimes.compute_flare_rates(clustered_df)
            )

    projected_df, *_ = run_concurrently(
        workspace.spark,
        save_pca_projection,
        save_regime_reports,
        lambda: model.save(workspace.spark, workspace.model(REGIME_MODEL)),
        lambda: workspace.report("regime_count_scores", scores.drop("centers")),
    )
    labels = projected_df.selectExpr(
        *id_columns, f"{len(model.ids)} AS k", "int(cluster_id) AS cluster_id"
    )
    return labels.select("*", regimes.regime_name())
