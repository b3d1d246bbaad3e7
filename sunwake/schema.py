"""Column names, schemas and lookup tables shared by all jobs."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

LABEL = "flare_class_encoded"
SEED = 42

# Measurement columns retained from each observation.
MEASURES = (
    "imf_b_avg",
    "bx_gse",
    "by_gse",
    "bz_gse",
    "bz_gsm",
    "sw_speed",
    "proton_density",
    "temperature",
    "flow_pressure",
    "electric_field",
    "kp_index",
    "r_sunspot",
    "dst_index",
    "ae_index",
    "proton_flux_10mev",
)


class FlareClass(NamedTuple):
    """A class on the X-ray flare scale."""

    code: int
    name: str
    severity_level: str
    description: str


# Flare classes from weakest to strongest, with their flare class dimension attributes.
FLARE_CLASSES = (
    FlareClass(0, "No Flare", "None", "Normal solar conditions"),
    FlareClass(1, "A", "Minimal", "Background level"),
    FlareClass(2, "B", "Low", "Minor flare"),
    FlareClass(3, "C", "Moderate", "Small flare with minor effects"),
    FlareClass(4, "M", "High", "Medium flare with radio blackouts"),
    FlareClass(5, "X", "Extreme", "Major flare with widespread impacts"),
)
CLASS_COUNT = len(FLARE_CLASSES)
MAJOR_CLASS = 4


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL fragment that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in names)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` present in ``df``, so jobs can run on tables with missing columns."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


READING_SCHEMA = (
    f"reading_id bigint, station_id bigint, ts timestamp_ntz, {double_columns_ddl(MEASURES)}, "
    "received_at timestamp_ntz"
)
REPORT_SCHEMA = (
    "report_id bigint, station_id bigint, start_time timestamp_ntz, flare_class string, "
    "peak_flux double, duration double, remarks string, received_at timestamp_ntz"
)
