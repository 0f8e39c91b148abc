"""Independent SQL (DuckDB dialect) stating what the model inputs return, used by the tests."""

from __future__ import annotations

from hearth.plans.panel_sql import CLEAN_PANEL_SQL
from hearth.presets import MODEL_COLUMNS

_COLS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_COLUMNS)

# The training table: clean panel rows before 2023 with a known home value.
ML_DATASET_SQL = f"""
SELECT zip, date, {_COLS} FROM ({CLEAN_PANEL_SQL}) WHERE year < 2023 AND home_value IS NOT NULL
"""

_Z = ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () IS NULL OR stddev_pop({c}) OVER () = 0 "
    f"THEN {c} - avg({c}) OVER () ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in MODEL_COLUMNS
)

# The training table z-scored with the population deviation of all its rows.
STANDARD_SCALE_SQL = f"SELECT zip, date, {_Z} FROM ({ML_DATASET_SQL})"

_HASH = "('0x' || substr(md5(concat_ws('|', '42', 'split', zip, strftime(date, '%Y-%m-%d'))), 1, 8))::BIGINT"

# Each training row's side of the seeded split.
TRAIN_TEST_SPLIT_SQL = f"""
SELECT zip, date, CASE WHEN {_HASH} < {int(0.2 * 2**32)} THEN 'test' ELSE 'train' END AS split
FROM ({ML_DATASET_SQL})
"""
