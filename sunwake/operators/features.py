"""The 90 engineered features: calendar, physics, rolling, lag and delta."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.functions.physics import FORMULAS, get_required_measures
from sunwake.functions.times import CALENDAR_FIELDS
from sunwake.operators.series import BlockedSeries, lag_value


class WindowFeature(NamedTuple):
    """A feature computed over a trailing window. ``span`` is in rows, which are usually hourly."""

    source: str
    kind: Literal["mean", "std", "lag", "delta"]
    span: int

    @property
    def is_rolling(self) -> bool:
        """Whether this is a rolling aggregate rather than a lag or delta."""
        return self.kind in ("mean", "std")

    @property
    def name(self) -> str:
        """The feature's column name."""
        if self.is_rolling:
            return f"{self.source}_{self.span}h_{self.kind}"
        return f"{self.source}_{self.kind}_{self.span}h"

    @property
    def reach(self) -> int:
        """The number of preceding rows the feature depends on."""
        return self.span - 1 if self.is_rolling else self.span

    def looking_back(self) -> Column:
        """Build the lag or delta expression for ``BlockedSeries.trailing``."""
        lagged = lag_value(self.source, self.span)
        return lagged if self.kind == "lag" else F.expr(self.source) - lagged


# Source columns and spans for the rolling, lag and delta features.
ROLLING_COLUMNS = (
    "sw_speed",
    "bz_gse",
    "imf_b_avg",
    "proton_density",
    "solar_wind_energy",
    "bz_magnitude",
)
LAG_COLUMNS = (
    "sw_speed",
    "bz_gse",
    "proton_density",
    "solar_wind_energy",
    "kp_index",
    "dst_index",
)
DELTA_COLUMNS = ("sw_speed", "bz_gse", "imf_b_avg", "proton_density")
ROLLING_SPANS = {3: ("mean",), 6: ("mean", "std"), 24: ("mean", "std")}
LAG_SPANS = (1, 3, 6, 12, 24)
DELTA_SPANS = (1, 6)

ROLLING = tuple(
    WindowFeature(source, kind, span)
    for span, kinds in ROLLING_SPANS.items()
    for source in ROLLING_COLUMNS
    for kind in kinds
)
LAGS = tuple(
    WindowFeature(source, "lag", span) for span in LAG_SPANS for source in LAG_COLUMNS
)
DELTAS = tuple(
    WindowFeature(name, "delta", span) for span in DELTA_SPANS for name in DELTA_COLUMNS
)

WINDOW_FEATURES = {feature.name: feature for feature in (*ROLLING, *LAGS, *DELTAS)}
ALL_FEATURES = (*CALENDAR_FIELDS, *FORMULAS, *WINDOW_FEATURES)

_ROW_FEATURES = {
    **{name: sql.format(t="ts") for name, sql in CALENDAR_FIELDS.items()},
    **FORMULAS,
}


def get_source_columns(name: str) -> list[str]:
    """Return the raw input columns that a feature is computed from."""
    if name in WINDOW_FEATURES:
        return get_source_columns(WINDOW_FEATURES[name].source)
    if name in FORMULAS:
        return get_required_measures(name)
    return ["ts" if name in CALENDAR_FIELDS else name]


def get_lookback_rows(feature_names: Sequence[str]) -> int:
    """Return the number of preceding rows needed to compute the given features."""
    return max(
        (
            feature.reach
            for name, feature in WINDOW_FEATURES.items()
            if name in feature_names
        ),
        default=0,
    )


def add_window_features(
    df: DataFrame,
    partition_key: str | None,
    order: Sequence[str],
    features: Sequence[WindowFeature],
    *,
    position: str | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add window features and an optional row number named ``position`` in one shuffle and sort."""
    lookback_rows = max((feature.reach for feature in features), default=0)
    lag_features = [feature for feature in features if not feature.is_rolling]
    series = BlockedSeries.of(
        df, partition_key, order, reach=lookback_rows, drop_copies=drop_copies
    ).trailing(
        sources=sorted({feature.source for feature in lag_features}),
        steps=sorted({feature.span for feature in lag_features}),
        columns={feature.name: feature.looking_back() for feature in lag_features},
    )
    if position:
        series = series.numbered(position)
    return series.rolling(
        {feature.name: tuple(feature) for feature in features if feature.is_rolling}
    ).rows


def _with_row_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    missing_features = [
        name
        for name in feature_names
        if name in _ROW_FEATURES and name not in df.columns
    ]
    return df.withColumns(
        {name: F.expr(_ROW_FEATURES[name]) for name in missing_features}
    )


def add_features(
    df: DataFrame,
    order: Sequence[str],
    feature_names: Sequence[str] = ALL_FEATURES,
    *,
    keep: Sequence[str] | None = None,
    extra: Sequence[WindowFeature] = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) and requested features that exist or are derivable.

    Windows are partitioned by station and sorted by ``order``; ``extra`` features share the same
    shuffle. With ``drop_copies``, redelivered rows are deduplicated. Row-level features are
    computed after the shuffle to reduce the number of shuffled columns.
    """
    input_columns = set(df.columns)
    keep = df.columns if keep is None else keep
    feature_names = [
        name
        for name in feature_names
        if name in input_columns or input_columns.issuperset(get_source_columns(name))
    ]
    missing_features = [name for name in feature_names if name not in input_columns]
    window_features = [
        *(
            WINDOW_FEATURES[name]
            for name in missing_features
            if name in WINDOW_FEATURES
        ),
        *extra,
    ]
    if window_features or drop_copies:
        window_sources = [feature.source for feature in window_features]
        row_sources = (
            column
            for name in missing_features
            if name in _ROW_FEATURES
            for column in get_source_columns(name)
        )
        required_columns = {
            "station_id",
            *order,
            *keep,
            *feature_names,
            *window_sources,
            *row_sources,
        }
        df = _with_row_features(df, window_sources)
        df = df.select(*(name for name in df.columns if name in required_columns))
        df = add_window_features(
            df, "station_id", order, window_features, drop_copies=drop_copies
        )
    output_columns = dict.fromkeys(
        (*keep, *feature_names, *(feature.name for feature in extra))
    )
    return _with_row_features(df, missing_features).select(*output_columns)
