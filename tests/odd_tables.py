"""Add edge cases to the smallest sample tables while respecting their key constraints. All added rows are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedwright import schemas

Tables = dict[str, list[dict]]

_EXTRA_TABLES = (
    "customer",
    "late_files",
    "late_requests",
    "extra_blocks",
    "extra_copybooks",
)
# Just before midnight on the day before a daylight saving time (DST) transition skips an hour.
_BASE_TIMESTAMP = datetime(2024, 3, 9, 23, 30)


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int = 7) -> None:
    source_tables = {
        name: pq.read_table(sample_dir / f"{name}.parquet")
        for name in (*schemas.TABLES, *_EXTRA_TABLES)
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    rng = random.Random(seed)
    for add_edge_cases in (
        _add_definition_edge_cases,
        _add_request_edge_cases,
        _add_file_edge_cases,
        _add_ledger_edge_cases,
        _add_mainframe_edge_cases,
        _add_customer_edge_cases,
    ):
        add_edge_cases(tables, rng)
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_tables[name].schema),
            output_dir / f"{name}.parquet",
            500,
        )


def _add_definition_edge_cases(tables: Tables, rng: random.Random) -> None:
    """Add extra years and databases, varied header and footer counts, null types and positions, and duplicate rows."""
    tables["table_defs"] = list(
        {row["tableid"]: row for row in tables["table_defs"]}.values()
    )
    tables["column_defs"] = list(
        {
            (row["tableid"], row["column_id"]): row for row in tables["column_defs"]
        }.values()
    )
    for row in tables["table_defs"]:
        if rng.random() < 0.4:
            row["header_count"], row["footer_count"] = rng.choices(
                [None, -1, 0, 1, 3, 12], k=2
            )
        if rng.random() < 0.3:
            row["load_type"] = rng.choice([None, " ", " Incremental "])
    for row in tables["column_defs"]:
        if rng.random() < 0.08:
            row[
                rng.choice(["column_datatype", "column_position", "source_column_name"])
            ] = None
    for row in list(tables["dataset_tables"]):
        if rng.random() < 0.4:
            overrides = {
                "data_year": rng.choice([None, 2022]),
                "final_db": rng.choice([None, " ", "cur-other"]),
            }
            tables["dataset_tables"].append(row | overrides)
    for name in ("table_defs", "column_defs", "dataset_tables"):
        tables[name] += rng.sample(tables[name], 40)


def _add_request_edge_cases(tables: Tables, rng: random.Random) -> None:
    """Add duplicated requests with sparse IDs and altered delimiters, destinations, tables or priorities."""
    folders = sorted({row["folder"] for row in tables["landing_files"]})
    delivered_requests = [
        row for row in tables["load_requests"] if row["destination_path"] in folders
    ]
    for i, row in enumerate(rng.sample(delivered_requests, 16)):
        overrides = rng.choice(
            [
                {"delimiter": rng.choice(["no delimiter", "1", "."])},
                {"destination_path": None},
                {"dataset_id": None, "table_name": None},
                {"table_name": f" {row['table_name']} "},
                {"processing_priority": "off-peak"},
            ]
        )
        tables["load_requests"] += [
            row | overrides | {"unique_id": (i - 12) * 2**58 + 1}
        ] * 2


def _add_file_edge_cases(tables: Tables, rng: random.Random) -> None:
    """Add sparse and negative line positions, blank lines, and exact, reversed, empty and truncated file copies."""
    lines_by_file: dict[int, list[str]] = {}
    for row in sorted(tables["landing_lines"], key=lambda row: row["line_pos"]):
        line = row["line"] if rng.random() > 0.02 else rng.choice(["", "  "])
        lines_by_file.setdefault(row["file_id"], []).append(line)
    for new_file_id, row in enumerate(rng.sample(tables["landing_files"], 18)):
        lines = lines_by_file.get(row["file_id"], [])
        lines_by_file[new_file_id] = [lines, lines[::-1], [], lines[:1]][
            new_file_id % 4
        ]
        tables["landing_files"].append(row | {"file_id": new_file_id})
    lines_by_file[99] = ["a line of a file that is not listed"]
    tables["landing_lines"] = [
        {"file_id": file_id, "line_pos": position, "line": line}
        for file_id, lines in lines_by_file.items()
        for position, line in zip(
            sorted(rng.sample(range(-(2**21), 2**22), len(lines))), lines
        )
    ]


def _add_ledger_edge_cases(tables: Tables, rng: random.Random) -> None:
    """Add ledger rows skewed toward a few requests and timestamps to produce many ties."""
    hot_requests = (
        rng.sample(tables["load_requests"], 25) + tables["load_requests"][-6:]
    )
    statuses = [
        schemas.RECEIVED,
        schemas.STARTED,
        schemas.FAILED,
        schemas.NO_METADATA,
        "di started",
        "Paused",
    ]
    statuses += [schemas.LOAD_STARTED, schemas.COMPLETED] * 4
    metric_types = sorted({row["chk_type"] for row in tables["audit_metrics"]})
    check_names = [
        *sorted({row["check_name"] for row in tables["check_results"]}),
        schemas.FINAL_RESULT,
    ]

    def sample_timestamp() -> datetime:
        return _BASE_TIMESTAMP + timedelta(
            minutes=25 * rng.randrange(10), microseconds=rng.choice([0, 0, 250_001])
        )

    for _ in range(400):
        request = rng.choice(hot_requests)
        row = {
            "refid": request["unique_id"],
            "dataset_id": request["dataset_id"],
            "table_name": request["table_name"],
        }
        value = rng.choice([None, "", " ", "0", "9", "10", " 10", "ten", "9" * 19])
        metric = {
            "chk_type": rng.choice(metric_types),
            "chk_value": value,
            "object_name": rng.choice(["A", None]),
        }
        result = {
            "check_name": rng.choice(check_names),
            "status": rng.choice(["Success", " failure "]),
        }
        tables["request_status"].append(
            row
            | {"status": rng.choice(statuses), "rec_insert_date": sample_timestamp()}
        )
        tables["audit_metrics"].append(
            row | metric | {"rec_insert_date": sample_timestamp()}
        )
        tables["check_results"].append(
            row | result | {"rec_insert_date": sample_timestamp()}
        )
    tables["check_results"].append(
        {
            "refid": 3,
            "check_name": "FINALRESULT",
            "status": "PASS",
            "rec_insert_date": _BASE_TIMESTAMP,
        }
    )
    for name in ("request_status", "audit_metrics", "check_results", "dataset_loads"):
        tables[name] += rng.sample(tables[name], 20)


def _add_mainframe_edge_cases(tables: Tables, rng: random.Random) -> None:
    """Corrupt random bytes in each file and re-split it into blocks of widely varying size, including empty blocks."""
    files: dict[tuple[str, int], bytearray] = {
        ("NO_COPYBOOK", 1): bytearray(99),
        ("HOST_ACCOUNT", 2): bytearray(5),
    }
    for row in sorted(tables["mainframe_blocks"], key=lambda row: row["block_no"]):
        files.setdefault((row["feed"], row["file_id"]), bytearray()).extend(
            row["payload"]
        )
    tables["mainframe_blocks"] = []
    for (feed, file_id), content in files.items():
        for offset in rng.sample(range(len(content)), len(content) // 25):
            content[offset] = rng.randrange(256)
        start, block_no = 0, -3
        while start < len(content):
            size = rng.choice([0, 1, 7, 48, 74, 500])
            block = {
                "block_no": block_no,
                "payload": bytes(content[start : start + size]),
            }
            tables["mainframe_blocks"].append(
                {"feed": feed, "file_id": file_id, **block}
            )
            start = start + size
            block_no = block_no + rng.choice([1, 1, 700])


def _add_customer_edge_cases(tables: Tables, rng: random.Random) -> None:
    """Inject boundary and out-of-range values for the exported record's fields."""
    edge_values = {
        "c_acctbal": [
            None,
            float("nan"),
            float("inf"),
            1.005,
            -0.004,
            -0.005,
            999999999.99,
            999999999.995,
            1e-9,
        ],
        "c_name": [None, "", "x" * 25, "x" * 26, "Zoë ¦ [é]", "5 €", " padded "],
        "c_nationkey": [None, -1, 32767, 32768, -32768, -32769],
        "c_custkey": [-12, 10**18 - 1, 10**18],
    }
    overrides = [
        (column, value) for column, values in edge_values.items() for value in values
    ]
    for row, (column, value) in zip(
        rng.sample(tables["customer"], len(overrides)), overrides
    ):
        row[column] = value
