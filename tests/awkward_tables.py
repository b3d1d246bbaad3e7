"""Small input tables that cover edge cases. All values, including the garbled text, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sunwake.learning.regimes import REGIME_FEATURES
from sunwake.schema import LABEL, MEASURES
from sunwake.sources.wind_files import WIND_FIELDS

# Covers a year boundary, a solar cycle boundary, both DST transitions and pre-epoch timestamps.
START_TIMES = (
    datetime(2014, 12, 30),
    datetime(2019, 12, 30),
    datetime(2021, 3, 13),
    datetime(2021, 11, 6),
    datetime(1969, 12, 30),
)
HOT_KEY_HOUR = datetime(2021, 3, 14, 2)

MEASURE_RANGES = {
    "sw_speed": (250, 800),
    "proton_density": (1, 25),
    "imf_b_avg": (1, 14),
    "temperature": (5e3, 5e5),
    "kp_index": (0, 9),
    "dst_index": (-110, 20),
}
BOUNDARY_VALUES = {
    "sw_speed": (0, 200, 350, 500, 1000, 1001, -1e-10),
    "proton_density": (0.1, 8, 16, 100, -1e-10),
    "imf_b_avg": (0, 4, 8, 50),
    "bz_gse": (-100, -2, -0.0, 2, 100),
    "kp_index": (0, 3, 5, 9),
    "dst_index": (-500, -50, -30, 100),
}
RAW_FLARE_CLASSES = (
    "A1",
    "b2.5",
    "C3",
    "m1.0",
    "X9",
    "x",
    "",
    " C1",
    "Q7",
    "М1",
    "Ｘ1",
    "calm",
    None,
)


def make_wind_line(year: object, day: object, hour: object, **fields: object) -> str:
    """Build a wind file line from the given fields, defaulting all others to 1."""
    values = {"obs_year": year, "obs_doy": day, "obs_hour": hour, **fields}
    return " ".join(str(values.get(name, 1)) for name in WIND_FIELDS)


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    """Write text files, keyed by relative path, to a directory and return its path."""
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return str(output_dir)


def _random_measures(rng: random.Random, dirty_values: tuple) -> dict:
    """Generate measures, some on bin edges. ``ae_index`` is null and ``flow_pressure`` constant."""
    row = {
        name: round(rng.uniform(*MEASURE_RANGES.get(name, (-6, 6))), 2)
        for name in MEASURES
    }
    row.update(
        {
            name: float(rng.choice(BOUNDARY_VALUES[name]))
            for name in BOUNDARY_VALUES
            if rng.random() < 0.1
        }
    )
    row.update(ae_index=None, flow_pressure=0.1)
    return {
        name: rng.choice(dirty_values) if rng.random() < 0.08 else row[name]
        for name in row
    }


def _random_station_hour(rng: random.Random) -> tuple[int, datetime]:
    """Return a random station and hour, skewed so about a third of rows share one hot key."""
    if rng.random() < 0.35:
        return 1, HOT_KEY_HOUR
    return rng.choice((1, 1, 2, 3, -4)), rng.choice(START_TIMES) + timedelta(
        hours=rng.randrange(72)
    )


def _random_offset(rng: random.Random) -> timedelta:
    return timedelta(
        seconds=rng.choice((0, 0, 0, 0, 7, 1799.999999, 1800, 1800.000001))
    )


def _random_delay(rng: random.Random) -> timedelta:
    return timedelta(hours=rng.choice((1, 1, 2, 2.01, 900, 90_000)))


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for reading_id in rng.sample(range(10**6), 900):
        station_id, hour = _random_station_hour(rng)
        ts = hour + _random_offset(rng)
        measures = _random_measures(rng, (None, math.nan, math.inf, -math.inf))
        if station_id == 2 and ts.year in (1969, 2015, 2019):
            measures = dict.fromkeys(MEASURES)
        if station_id == 3:
            measures["kp_index"] = None
        keys = {"reading_id": reading_id, "station_id": station_id, "ts": ts}
        rows.append({**keys, **measures, "received_at": ts + _random_delay(rng)})
    rows[0].update(station_id=5, **dict.fromkeys(MEASURES))
    rows[1].update(station_id=6, ts=None)
    return [*rows, *rng.choices(rows, k=40), *[rows[2]] * 4500]


def _make_reports(rng: random.Random) -> list[dict]:
    rows = []
    for report_id in range(400):
        station_id, hour = (
            _random_station_hour(rng) if report_id > 3 else (9, HOT_KEY_HOUR)
        )
        start_time = hour + _random_offset(rng)
        rows.append(
            {
                "report_id": report_id,
                "station_id": station_id,
                "start_time": start_time if rng.random() > 0.03 else None,
                "flare_class": rng.choice(RAW_FLARE_CLASSES),
                "peak_flux": rng.choice((1e-8, 2.5e-6, 3e-4, None, math.nan, math.inf)),
                "duration": rng.choice((4.0, 12.5, -1.0, None, math.nan, -math.inf)),
                "remarks": "none",
                "received_at": start_time + _random_delay(rng),
            }
        )
    return [*rows, *rng.choices(rows, k=40)]


def _make_samples(rng: random.Random) -> list[dict]:
    """Generate imbalanced samples: class 2 is absent, class 1 has one sample and class 5 has three."""
    labels = [1, 5, 5, 5, *rng.choices((0, 3, 4), (6, 3, 1), k=696)]
    rows = []
    for sample_id, label in zip(rng.sample(range(10**6), 700), labels, strict=True):
        station_id, ts = _random_station_hour(rng)
        measures = _random_measures(rng, (None,))
        if label == 3:
            measures["sw_speed"] = float(rng.randrange(520, 900))
        keys = {"sample_id": sample_id, "station_id": station_id, "ts": ts}
        rows.append({**keys, **measures, LABEL: label})
    rows[-1]["station_id"] = 5
    return rows


def _make_forecasts(rng: random.Random, samples: list[dict]) -> list[dict]:
    sample_ids = [-1, *(sample["sample_id"] for sample in samples)]
    no_flare_id = next(sample["sample_id"] for sample in samples if sample[LABEL] == 0)
    probabilities = (0.0, 0.25, 0.5, 1.0, None, math.nan, math.inf)
    forecasts = [
        (
            rng.choice(sample_ids),
            forecaster,
            rng.choice((0, 0, 2, 3, None)),
            rng.choice(probabilities),
        )
        for forecaster in ("desk", "Desk", "desk ", "")
        for _ in range(120)
    ]
    forecasts += [
        (no_flare_id, "one call", 0, 0.1),
        (no_flare_id, "silent", None, None),
        (-1, "lost", 1, 0.2),
    ]
    columns = ("sample_id", "forecaster", "predicted_class", "flare_probability")
    return [
        dict(zip(columns, forecast, strict=True))
        for forecast in [*forecasts, *forecasts[:30]]
    ]


def _make_centers() -> list[dict]:
    """Build cluster centers. Center 7 duplicates center 1, and center 40 is far from every sample."""
    offsets = {40: 30.0, 7: 0.4, 0: -0.4, 1: 0.4, 3: 0.05}
    return [
        {
            "cluster_id": cluster_id,
            **{name: offset + i / 90 for i, name in enumerate(REGIME_FEATURES)},
        }
        for cluster_id, offset in offsets.items()
    ]


def _make_wind_files(rng: random.Random) -> dict[tuple[int, str], list[str]]:
    dirty_values = (
        "9999.",
        "99.99",
        "999.9",
        "NaN",
        "inf",
        "4,5",
        "1d",
        "0x1p3",
        "1e999",
        "٣",
        "+.5e1",
    )

    def make_hourly_lines(year: int, count: int) -> list[str]:
        return [
            make_wind_line(year, 72, hour, **_random_measures(rng, dirty_values))
            for hour in range(count)
        ]

    edge_case_lines = [
        "",
        " \t ",
        "# a comment",
        "\t" + make_wind_line(2021, 366, 25).replace(" ", " \t ") + "  ",
        make_wind_line(2021.9, 0, -0.5),
        make_wind_line("2.021E+03", "5.", "+3"),
        *(make_wind_line(year, 1, 0) for year in (0, 1, 9999, 10_000, "20x4", "1e30")),
        *(make_wind_line(9998, day, 0) for day in (730, 731, "1e12", "2e9")),
        make_wind_line(1, 1, -1),
        "2021 100 1",
        "2021 100",
    ]
    return {
        (1, "wind_2021.dat"): [
            *make_hourly_lines(2021, 90),
            *edge_case_lines,
            *make_hourly_lines(2021, 5),
        ],
        (1, "wind_2021 +%41:.dat"): make_hourly_lines(2021, 10),
        (1, "wind_2021_again.dat"): make_hourly_lines(2021, 95),
        (1, "wind_0.dat"): [
            *make_hourly_lines(2021, 99),
            make_wind_line(2021, 1, 1) + " 7",
        ],
        (-2, "wind_.dat"): make_hourly_lines(2019, 60),
        (3, "wind_blank.dat"): [""],
    }


def _make_flare_files() -> dict[tuple[int, str], list[str]]:
    return {
        (1, "flares.csv"): [
            '"note, ""free"" text",Peak_Time,TYPE, Date ,start_length,Intensity',
            '"a, b",1e-6,M1.0,2021-03-13 02:30:00,9,1',
            ',.5," x1",2021-03-14T02:30:00',
            f'"{"long, ""text"" " * 900}",NaN,"", 2021/03/13 05:30 ,1,2,3,4',
            ",1d,c3,2021-03-13 02:10",
            ",1d,c3,2021-03-13 02:10",
            "",
            ",1,A,2021-02-29 00:00:00",
            ",1,A,2021-03-13 24:00:00",
            ",1,A,2021-03-13 10:00:60",
            ",1,A,2021-3-13 10:00:00",
            ",1,A,2021-03-13T10:00",
            ",1,A,2021-03-13",
        ],
        (1, "_hidden: 100%.csv"): ["timestamp,decay_time", "2021-03-13 07:00, 12.5 "],
        (-2, ".csv"): ["time,time,class,flux", "2019-03-13 04:00:00,-3,X2,4E-4"],
        (-2, "no_time.csv"): ["zone,class", "Z1,C1"],
        (3, "header_only.csv"): ["date"],
        (3, "blank.csv"): [""],
    }


def _make_line_records(files: dict[tuple[int, str], list[str]]) -> list[dict]:
    return [
        {
            "station_id": station_id,
            "file_name": file_name,
            "line_no": line_no,
            "raw_line": line,
        }
        for (station_id, file_name), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all seven tables to a directory, with rows in random order, and return its path."""
    rng = random.Random(7)
    samples = _make_samples(rng)
    tables = {
        "wind_readings": _make_readings(rng),
        "flare_reports": _make_reports(rng),
        "labeled_hours": samples,
        "flare_forecasts": _make_forecasts(rng, samples),
        "regime_centers": _make_centers(),
        "wind_lines": [
            {**record, "arrived_at": datetime(2022, 1, len(record["file_name"]))}
            for record in _make_line_records(_make_wind_files(rng))
        ],
        "flare_lines": _make_line_records(_make_flare_files()),
    }
    type_overrides = {
        "ae_index": pa.float64(),
        LABEL: pa.int32(),
        "predicted_class": pa.int32(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rng.sample(rows, len(rows)))
        fields = [
            (field.name, type_overrides.get(field.name, field.type))
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), output_dir / f"{name}.parquet")
    return str(output_dir)
