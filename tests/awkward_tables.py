"""Generate a copy of the small test tables with schema-valid edge-case rows.

All corrupted text, keys and numbers here are synthetic test data.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from flowsentry.schema import FEATURES, RAW_TYPES, SPLITS

EDGE_CASE_NUMBERS = [
    *(
        "1d",
        "2F",
        "0x1p3",
        "0x10",
        "1_000",
        "1 2",
        ".",
        "-",
        "e5",
        "1e",
        "٣",
        "\x011",
        "1\x7f",
    ),
    *(
        "1\u00a0",
        "1\u2028",
        "infinit",
        "--1",
        "\t1 ",
        "+.5",
        "5.",
        "007",
        "-0",
        "1E+2",
        "1e-400",
    ),
    *(
        "-nan",
        "+NaN",
        "INF",
        "-infinity",
        "1e400",
        "1e39",
        "0.49999999999999994",
        "-0.5",
        "1.5",
    ),
    *(
        "127.5",
        "-128.4",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ),
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    '"',
    '""',
    'a"",""b',
    "\\",
    '\\"',
    "#x",
    "a;b,c|d",
    " É ",
    "İ",
    "null",
    "\0",
]

# Keys that differ only in case or whitespace, look numeric, or contain special path characters.
PIPED = "a/../b=c%20 [d]*'${spark.master}"
UNREGISTERED = "stray"
EDGE_CASE_KEYS = [PIPED, "Office", "office ", "007"]


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    names = [
        "dataset_registry",
        "flow_lines",
        "raw_flows",
        "model_bundles",
        "flow_scores",
    ]
    names += ["training_runs", "epoch_scores", *(f"{split}_flows" for split in SPLITS)]
    source_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in names
    }
    rows = {name: table.to_pylist() for name, table in source_tables.items()}
    rng = random.Random(7)

    _add_exports(rows["dataset_registry"], rows["flow_lines"], rng)
    _corrupt_raw_flows(rows["raw_flows"], rng)
    _add_small_datasets(rows, rng)
    _corrupt_scores(
        rows["flow_scores"], {"source_key": "lonely", "target_key": "é"}, rng
    )
    _corrupt_scores(rows["epoch_scores"], {"run_id": -1, "epoch": 9}, rng)
    rows["epoch_scores"] = [
        row for row in rows["epoch_scores"] if row["epoch"] % 9 != 2
    ]
    rows["training_runs"][0]["learning_rate"] = None

    for name, table in source_tables.items():
        rng.shuffle(rows[name])
        shuffled = pa.Table.from_pylist(rows[name], table.schema)
        pq.write_table(shuffled, f"{target_dir}/{name}.parquet", row_group_size=200)


def _add_exports(registry: list[dict], lines: list[dict], rng: random.Random) -> None:
    for key, delimiter in zip(EDGE_CASE_KEYS, "|\t,\\"):
        columns = rng.sample([name.title() for name in RAW_TYPES], len(RAW_TYPES))
        header = delimiter.join(columns)
        registry.append(
            {
                "dataset": key,
                "dataset_name": f"it's {key}",
                "csv_folder": "shared folder/[export]",
                "csv_delimiter": delimiter,
                "csv_header": header,
            }
        )
        texts = [
            header,
            "",
            " ",
            header.lower(),
            delimiter * 54,
            delimiter * 55,
            'a"b',
            '"a"b',
        ]
        for value in [*EDGE_CASE_NUMBERS, *EDGE_CASE_TEXTS] * 2:
            fields = [str(rng.randrange(2)) for _ in columns]
            needs_quotes = '"' in value or delimiter in value or rng.random() < 0.3
            csv_value = '"' + value.replace('"', '""') + '"' if needs_quotes else value
            fields[rng.choice([0, 54, rng.randrange(55)])] = csv_value
            texts.append(delimiter.join(fields))
        file_names = ["_hidden.csv", "a b+c%2F.csv", "x/y.csv", "é.csv", ""]
        for text in texts:
            line = {"dataset": key, "file_name": rng.choice(file_names), "line": text}
            lines.append({"line_id": -len(lines), **line})
    header_only_row = {
        "dataset": EDGE_CASE_KEYS[-1],
        "file_name": "bare.csv",
        "line": header,
    }
    lines.append({"line_id": 0, **header_only_row})
    lines.append({**lines[1], "line_id": 1, "dataset": UNREGISTERED})


def _corrupt_raw_flows(flows: list[dict], rng: random.Random) -> None:
    rows_to_corrupt = iter(rng.sample(flows, len(flows)))
    for column in ("l7_proto", "label"):
        for value in EDGE_CASE_NUMBERS:
            next(rows_to_corrupt)[column] = value
    for column in ("attack", "ipv4_src_addr"):
        for value in [*EDGE_CASE_TEXTS, "a\nb", "a\r\nb", "\r", "\n"]:
            next(rows_to_corrupt).update({column: value, "label": "1"})
    for column in RAW_TYPES:
        next(rows_to_corrupt)[column] = None
    for value in (math.nan, -math.inf, 1e300, 3.4028235e38, -3.5e38, 5e-324, -0.0):
        next(rows_to_corrupt)["src_to_dst_iat_avg"] = value
    for value in (-(2**63), 2**63 - 1, 2**63 - 2, -1, 0):
        next(rows_to_corrupt).update(flow_id=value, in_bytes=value)
    next(rows_to_corrupt)["flow_start_milliseconds"] = -1
    for key in [*EDGE_CASE_KEYS, UNREGISTERED, ""]:
        for _ in range(rng.randrange(1, 12)):
            next(rows_to_corrupt)["dataset"] = key


def _add_small_datasets(rows: dict[str, list[dict]], rng: random.Random) -> None:
    """Add datasets covering one row, one class, all duplicates, and low variance at a huge mean."""
    for split in SPLITS:
        flows, template = rows[f"{split}_flows"], rows["train_flows"][0]
        overrides = [{"dataset": "single"}, *[{"dataset": "copies"}] * 25]
        for _ in range(60):
            values = {name: rng.gauss(0, 1) for name in FEATURES}
            values["in_bytes"] = 2.0**30 + 128 * rng.randrange(2)
            values["out_bytes"] = -values["in_pkts"]
            overrides.append({"dataset": PIPED, "label": 1, **values})
        flows += [
            template | row | {"flow_id": -index} for index, row in enumerate(overrides)
        ]
    rows["test_flows"][0]["out_bytes"] = 3e38


def _corrupt_scores(scores: list[dict], new_group: dict, rng: random.Random) -> None:
    rows_to_corrupt = iter(rng.sample(scores, len(scores)))
    for value in (
        None,
        math.nan,
        math.inf,
        -0.1,
        1.1,
        -0.0,
        0.0,
        5e-324,
        0.15,
        0.35,
        0.5,
        1.0,
    ):
        next(rows_to_corrupt)["p_attack"] = value
        next(rows_to_corrupt)["p_normal"] = value
        next(rows_to_corrupt).update(p_attack=value, p_normal=value)
    for label in (None, 2, -1):
        next(rows_to_corrupt)["label"] = label
    scores.append(
        scores[0] | new_group | {"label": 0, "p_normal": 0.5, "p_attack": 0.5}
    )
