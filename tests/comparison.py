"""Helpers for comparing query results with their reference SQL, run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Flux values are far smaller than the absolute tolerance used for all other columns.
ABSOLUTE_TOLERANCE = 1e-9
SMALL_MAGNITUDE_COLUMNS = ("peak_flux", "max_peak_flux")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_keys, rounded_keys = {}, {}
    for field in table.schema:
        if pa.types.is_floating(field.type):
            rounded_keys[field.name] = pc.round(table[field.name], 7)
        elif not pa.types.is_nested(field.type):
            exact_keys[field.name] = table[field.name]
    sort_keys = pa.table({**exact_keys, **rounded_keys})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _normalize_field(field: pa.Field) -> tuple[str, str]:
    value_type = field.type.value_type if pa.types.is_nested(field.type) else field.type
    return field.name, str(value_type).removeprefix("large_").removesuffix("_view")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _sort_rows(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert list(map(_normalize_field, actual.schema)) == list(
        map(_normalize_field, expected.schema)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null() == expected[name].is_null()
            ), f"nulls in {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=0 if name in SMALL_MAGNITUDE_COLUMNS else ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of running ``sql`` on ``data_dir``."""
    assert_same_rows(actual, run_sql(sql, data_dir))


def assert_predicts_argmax(predictions_df: DataFrame) -> None:
    """Assert that every row has six valid class probabilities and predicts the most likely class."""
    table = predictions_df.toArrow()
    probabilities = np.array(table["probabilities"].to_pylist())
    assert probabilities.shape[1] == 6 and probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert table["predicted_class"].to_pylist() == probabilities.argmax(axis=1).tolist()
