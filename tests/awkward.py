"""Source tables with edge cases injected into their non-key columns. All injected values are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

EDGE_CASE_STRINGS = [
    "",
    " ",
    "\u3000a\u2028",
    "it's",
    'say "x",y',
    "back\\slash",
    "two\r\nlines",
    "`{0}`$",
    "\U0001f600",
    "\uffff",
    "Sİ",
]
EDGE_CASE_NUMBERS = [None, np.nan, np.inf, -np.inf, -0.0, 0.0, -1.5]

EDGE_CASE_CSV_TEXTS = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    '\ufeff\r\n Edad ,edad,I.M.C.\r\n1,2,3\r\n\r\n"4,5"\r\n1,2,3,4\r\n \r\n6\r',
    '"edad,imc\n1,2',
    'Tipo\u00a0 Diabetes,#,\n"a ""b""",TRUE,1234567890123456789\na"b\n"a"b\nNA,false,+1\n"\U0001f600\u2028x\r"',
]

# Constraints to preserve: key columns, non-nullable columns and tables that must not have duplicate rows.
KEY_COLUMNS = {
    "record_id",
    "file_id",
    "sample_id",
    "score_id",
    "estimate_id",
    "search_id",
    "setting",
    "fold",
    "task",
}
NON_NULL_COLUMNS = {
    "dataset",
    "model",
    "params",
    "clinic_name",
    "received_at",
    "scored_at",
}
TABLES_WITHOUT_DUPLICATES = {"clinics", "csv_files", "model_input_table", "lab_panel"}


def write_edge_case_tables(source_dir: str, out_dir: Path) -> str:
    """Write tables with edge-case values, ties in a third of the rows and, where allowed, a heavily duplicated row."""
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        keys = (
            KEY_COLUMNS
            | {table.column_names[0]}
            | ({"model"} if name == "cv_folds" else set())
        )
        table = table.filter(
            ~table.to_pandas()
            .duplicated(list(keys & set(table.column_names)))
            .to_numpy()
        )
        tied_indices = np.flatnonzero(rng.random(len(table)) < 1 / 3)
        columns = [
            (
                table[field.name]
                if field.name in keys
                else _inject_edge_cases(table, field, tied_indices, rng)
            )
            for field in table.schema
        ]
        indices = np.arange(len(table))
        if name not in TABLES_WITHOUT_DUPLICATES:
            indices = np.concatenate(
                [indices, indices[::9], np.full(len(table) // 2, indices[-1])]
            )
        pq.write_table(
            pa.table(columns, table.schema.names).take(rng.permutation(indices)),
            out_dir / f"{name}.parquet",
        )
    return str(out_dir)


def _inject_edge_cases(
    table: pa.Table, field: pa.Field, tied_indices: np.ndarray, rng: np.random.Generator
) -> pa.Array:
    values = table[field.name].to_pylist()
    if field.name == "csv_text":
        return pa.array(
            EDGE_CASE_CSV_TEXTS + values[len(EDGE_CASE_CSV_TEXTS) :], field.type
        )
    tied_value = next(
        (value for value in values if value is not None and value == value), None
    )
    for index in tied_indices:
        values[index] = tied_value
    edge_cases = {pa.string(): EDGE_CASE_STRINGS, pa.float64(): EDGE_CASE_NUMBERS}.get(
        field.type, []
    ) + [None] * (field.name not in NON_NULL_COLUMNS)
    for index, value in zip(
        rng.permutation(len(values))[: len(values) // 4], edge_cases * 2
    ):
        values[index] = value
    return pa.array(values, field.type)
