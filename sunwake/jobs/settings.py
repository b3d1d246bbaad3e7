"""Pipeline settings, with optional per-section overrides from a TOML file."""

from __future__ import annotations

import tomllib
from dataclasses import asdict, dataclass, replace

from sunwake.learning.boosting import BoostingSettings
from sunwake.learning.forest import ForestSettings
from sunwake.learning.kmeans import KMeansSettings
from sunwake.learning.regimes import RegimeCounts
from sunwake.operators.cleaning import CleaningLimits
from sunwake.operators.olap import Focus
from sunwake.operators.rules import RuleThresholds


@dataclass(frozen=True)
class Settings:
    """Pipeline settings, with one section per configurable component."""

    cleaning: CleaningLimits = CleaningLimits()
    olap: Focus = Focus()
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    kmeans: KMeansSettings = KMeansSettings()
    regimes: RegimeCounts = RegimeCounts()
    rules: RuleThresholds = RuleThresholds()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Apply TOML overrides to the defaults. Unknown sections or keys raise ``ValueError``."""
        defaults, sections = cls(), {}
        known_settings = asdict(defaults)
        for section, overrides in tomllib.loads(text).items():
            if section not in known_settings or not isinstance(overrides, dict):
                raise ValueError(
                    f"[{section}] is not one of the sections {', '.join(known_settings)}."
                )
            if unknown_keys := sorted(
                overrides.keys() - known_settings[section].keys()
            ):
                raise ValueError(
                    f"[{section}] has no setting {', '.join(unknown_keys)}."
                )
            sections[section] = replace(getattr(defaults, section), **overrides)
        return cls(**sections)
