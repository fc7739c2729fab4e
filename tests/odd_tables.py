"""Generate copies of the dataset tables with synthetic edge-case values injected for testing."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "__NA__",
    "None",
    "nan",
    " a b　",
    "ABC\n",
    "x\r\ny",
    "lone\rreturn",
    '"',
    'a,"b"',
    "back\\slash\\",
    "${env:HOME}",
    "it's",
    "#note",
    "٣٤",
    "²",
    "🙂_～",
    "-",
    "a//",
    "1e999",
    " +4 ",
    "12d",
    "TRUE\t",
]
EDGE_CASE_DOUBLES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -0.0,
    0.0,
    0.42,
    0.5,
    0.58,
    -1e-300,
]
EDGE_CASE_INTEGERS = [None, 0, -1, 2**40]

_TARGETS = {"cancelled", "queue_no", "routed_to"}
_HOT_KEYS = {"seller_code": None, "berth": "H/1/L", "booking_id": "hot_01"}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Write tables with edge-case values, hot keys, duplicates and extreme row numbers, shuffled across files."""
    rng = random.Random(5)
    for domain in ("booking", "ticket", "listing"):
        for split in ("train", "test", "template"):
            table = pq.read_table(f"{source_dir}/{domain}_{split}.parquet")
            rows = [
                _inject_edge_cases(row, table.schema, rng) for row in table.to_pylist()
            ]
            rows += [dict(row) for row in rows[:3]]
            for row_index, row in enumerate(rows):
                row["row_no"] = (row_index - 20) * 2**33 + rng.randrange(1000)
            rng.shuffle(rows)
            table_dir = output_dir / f"{domain}_{split}.parquet"
            table_dir.mkdir()
            for file_index in range(3):
                pq.write_table(
                    pa.Table.from_pylist(rows[file_index::3], table.schema),
                    table_dir / f"part-{file_index}.parquet",
                )


def _inject_edge_cases(row: dict, schema: pa.Schema, rng: random.Random) -> dict:
    values_by_type = {
        pa.string(): EDGE_CASE_TEXTS,
        pa.float64(): EDGE_CASE_DOUBLES,
        pa.int64(): EDGE_CASE_INTEGERS,
        pa.bool_(): [None],
    }
    for field in list(schema)[2:]:
        if rng.random() < 0.06:
            is_flag = field.name in ("furnished", "balcony", "tax_paid", "insured")
            row[field.name] = (
                None
                if field.name in _TARGETS or is_flag
                else rng.choice(values_by_type[field.type])
            )
    if rng.random() < 1 / 3:
        row |= {name: value for name, value in _HOT_KEYS.items() if name in row}
    return row
