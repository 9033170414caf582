"""Small test warehouses for the queries. All rows are synthetic, and most are intentionally malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from changewright.layout import PIPE_METADATA, after, before
from changewright.queries.flatten import ROSTER_COLUMNS
from changewright.queries.warehouse import POLICY_WIDTH, PROVIDERS, SCHEMAS
from changewright.sources.landing import LINE_SCHEMA
from tests.support import make_arrow_table

LINE_TABLES = ("provider_lines", "policy_lines", "roster_lines", "sidecar_lines")

KEY_PARTS = ["1", "1", "2", "null", "1~2", "2~", "", None]
TEXTS = [
    "a",
    "A",
    "b c",
    "é",
    "\U0001f600",
    "～",
    "\xa0x",
    "x\u2028",
    "x\x85",
    "\\",
    "#",
    "",
    None,
]
AMOUNTS = [
    "1",
    "-0.5",
    "20.25",
    "9999999999.99",
    "1" * 11,
    "1.234",
    "1e3",
    "1.",
    "٣",
    "",
    None,
]
VALID_DATES = ["2024-02-29", "0001-01-01", "1582-10-10"]
DATES = [*VALID_DATES, "2023-02-29", "0000-01-01", "2024-1-1", "?", None]
TIMES = ["2024-01-05 10:00:00"] * 8 + [
    "2024-03-10 02:30:00",
    "2024-02-30 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05T10:00:00",
    "2024-01-05",
    None,
]
OPS = ["I", "I", "I", "U", "U", "U", "U", "U", "D", "D", "i", "X", "", None]
BOUNDARY_TIMES = [datetime(2024, 1, day) for day in (1, 15, 20)] + [
    datetime(2024, 2, day) for day in (1, 10, 12, 19, 26)
]


def write_empty_warehouse(output_dir: Path) -> None:
    """Write a warehouse in which every table is empty except the sidecar metadata."""
    _write_tables(
        output_dir, {"sidecar_lines": _number_lines(random.Random(0), _sidecars())}
    )


def write_edge_case_warehouse(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    files_by_table = {
        "provider_lines": _random_provider_files(rng),
        "policy_lines": _random_policy_files(rng),
        "roster_lines": _random_roster_files(rng),
        "sidecar_lines": _sidecars(),
    }
    seqs = rng.sample(range(-100, 5000), 900)
    claim_changes = _changes(rng, seqs[:600], _random_claim_image)
    _write_tables(
        output_dir,
        {
            **{
                name: _number_lines(rng, files)
                for name, files in files_by_table.items()
            },
            "claim_changes": claim_changes,
            "member_changes": _changes(rng, seqs[600:], _random_member_image),
            "claim_base": _unload(rng),
            "claim_audit": _unload(rng),
            "landed_files": _random_landing_log(
                rng, list(files_by_table["provider_lines"])
            ),
            "change_reviews": [(seq, rng.choice([0, 0, 1, 2])) for seq in seqs[::3]],
        },
    )


def _write_tables(output_dir: Path, rows_by_table: dict) -> None:
    for name, schema in {**SCHEMAS, **dict.fromkeys(LINE_TABLES, LINE_SCHEMA)}.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def _number_lines(rng, files: dict) -> list[tuple]:
    """Return shuffled (path, line number, line) rows with non-contiguous line numbers."""
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in zip(
            sorted(rng.sample(range(1, 3 * len(lines) + 1), len(lines))), lines
        )
    ]
    return rng.sample(rows, len(rows))


def _to_raw_value(rng, value):
    """Format a value with random quoting and padding, as the replication tool might write it."""
    if value is None:
        return None
    return rng.choice(
        ['"{}"'] * 4 + ["{}", ' "{} "\t', '\x01"{}\x00"', '\f"\v{}""']
    ).format(value)


def _random_timestamp(rng) -> datetime:
    if rng.random() < 0.15:
        return rng.choice([*BOUNDARY_TIMES, datetime(2024, 3, 10, 2, 30)])
    return BOUNDARY_TIMES[0] + timedelta(
        microseconds=rng.randrange(-(10**11), 5 * 10**12)
    )


def _random_member_no(rng):
    edge_cases = ["M1", "\U0001f600", "～", "", None]
    return rng.choice(["hot"] * 25 + [f"m{n}" for n in range(70)] + edge_cases)


def _random_claim_image(rng) -> list:
    claim_no = rng.choice(["hot"] * 20 + [f"c{n}" for n in range(25)] + KEY_PARTS)
    item_no = (
        "1" if claim_no == "hot" else rng.choice([*KEY_PARTS, "007", "1234567890"])
    )
    status = rng.choice(["NEW", "PAID", "paid", "(none)", "", None])
    other_fields = [rng.choice(values) for values in (AMOUNTS, DATES, TEXTS)]
    return [
        claim_no,
        item_no,
        _random_member_no(rng),
        rng.choice(["p", None]),
        status,
        *other_fields,
    ]


def _random_member_image(rng) -> list:
    state = rng.choice(["QA", "QA", "XB", None])
    plan = rng.choice(["A", "A", "A", None])
    return [
        _random_member_no(rng),
        rng.choice(TEXTS),
        state,
        plan,
        rng.choice(DATES),
        rng.choice(TEXTS),
    ]


def _random_image_pair(rng, op, make_image) -> list:
    """Return mostly matching before and after images. Inserts and deletes occasionally populate both."""
    pre = make_image(rng)
    post = [
        old if rng.random() < 0.75 else new for old, new in zip(pre, make_image(rng))
    ]
    if op in ("I", "D") and rng.random() < 0.9:
        pre, post = ([None] * len(pre), post) if op == "I" else (pre, [None] * len(pre))
    return pre + post


def _changes(rng, seqs, make_image) -> list[tuple]:
    rows = []
    for seq in seqs:
        op = rng.choice(OPS)
        fields = [
            op,
            rng.choice(["clerk7", "etl", None]),
            *_random_image_pair(rng, op, make_image),
        ]
        raw_fields = [_to_raw_value(rng, field) for field in fields]
        rows.append((seq, _random_timestamp(rng), *raw_fields, rng.randint(1, 24)))
    rows += rng.choices(rows, k=30) + [rows[0]] * 100
    return rng.sample(rows, len(rows))


def _unload(rng) -> list[tuple]:
    return [
        (row_id, *(_to_raw_value(rng, value) for value in _random_claim_image(rng)))
        for row_id in rng.sample(range(-10, 1000), 150)
    ]


def _random_landing_log(rng, provider_paths) -> list[tuple]:
    """Return a landing log that omits some files, lists some empty ones and has tied timestamps."""
    rows = [
        (
            file_id,
            f"claim/{file_id}.csv",
            rng.choice(["claim"] * 6 + ["member", "Claim"]),
            rng.choice([_random_timestamp(rng), *BOUNDARY_TIMES[2:5]]),
            rng.choice([None, 0, *range(22, 28)]),
        )
        for file_id in range(3, 28)
    ]
    logged_paths = [*provider_paths[1:], provider_paths[1]]
    return rows + [
        (100 + i, path, "provider", _random_timestamp(rng), 1)
        for i, path in enumerate(logged_paths)
    ]


def _random_pipe_line(rng, fields) -> str:
    line = "|".join(_to_raw_value(rng, field) or "" for field in fields)
    corruption_draw = rng.random()
    if corruption_draw < 0.05:
        return line[: rng.randrange(len(line))]
    return line + "|extra" if corruption_draw < 0.1 else line


def _random_provider_line(rng) -> str:
    def make_image(rng):
        provider_no = rng.choice(["hot"] * 8 + ["p1", "p2", "p3", "1~", *KEY_PARTS])
        return [provider_no, rng.choice(KEY_PARTS), *rng.choices([*TEXTS, "a,b"], k=5)]

    if rng.random() < 0.12:
        return rng.choice(
            ["", " \t\x00", "\xa0", "|" * 17, "rest of|it", '"a|b"|"c', "2024-"]
        )
    op = rng.choice(OPS)
    seq = rng.choice(
        [str(rng.randrange(60))] * 9 + ["007", "9" * 18, "9" * 19, "-1", "1 2", None]
    )
    return _random_pipe_line(
        rng,
        [rng.choice(TIMES), seq, op, "etl", *_random_image_pair(rng, op, make_image)],
    )


def _random_provider_files(rng) -> dict:
    line_counts = {
        "in1/big.csv": 250,
        "in1/a b+c%.csv": 40,
        "in2/é.csv": 40,
        "in2/deep/x,y.csv": 6,
    }
    files = {
        f"provider/{path}": [_random_provider_line(rng) for _ in range(line_count)]
        for path, line_count in line_counts.items()
    }
    small_file_lines = files["provider/in2/deep/x,y.csv"]
    return {
        **files,
        "provider/in3/big.csv": files["provider/in1/big.csv"],
        "provider/in3/again.csv": small_file_lines,
        "provider/in3/reordered.csv": small_file_lines[::-1],
        "provider/in3/longer.csv": [*small_file_lines, ""],
        "provider/in3/blank.csv": ["", " "],
        "provider/in3/headless.csv": ["", "no opening", 'still "none', "2024-01-01|x"],
        'no"directory.csv': small_file_lines,
    }


def _random_policy_files(rng) -> dict:
    value_pools = [
        ["1", "-20", None],
        ["1", "2.5", ""],
        VALID_DATES,
        [None, ""],
        DATES,
        AMOUNTS,
        TEXTS,
    ]

    def make_image(rng):
        return [
            rng.choice(value_pools[i % len(value_pools)])
            for i in range((POLICY_WIDTH - 4) // 2)
        ]

    def make_line(op):
        return _random_pipe_line(
            rng, [TIMES[0], "1", op, "a,b", *_random_image_pair(rng, op, make_image)]
        )

    return {
        "policy/in1/a.csv": [*map(make_line, OPS), "", "short|line"],
        "policy/in2/b,c.csv": [make_line("U")],
    }


def _random_roster_files(rng) -> dict:
    unquoted_values = ["", "", "a", " b ", "007", "x|y", "^", "\\", "é", "\x00", "#"]
    values = [*unquoted_values, '""', '"c,d"', '" e\\"', '"\x00,\x00"']

    def make_line():
        return ",".join(rng.choices(values, k=rng.choice([1, 9, 18, 18, 18, 20, 23])))

    paths = [
        "in1/a.csv",
        "in1/b.csv",
        "in2/a.csv",
        "in3/a.csv",
        "none/a.csv",
        "top.csv",
    ]
    return {
        f"roster/{path}": [*(make_line() for _ in range(25)), " ", "," * 17]
        for path in paths
    }


def _sidecars() -> dict:
    def make_roster_header(columns, separator=","):
        return separator.join(["seq", "op", *before(columns), *after(columns)])

    provider_columns = [
        *PIPE_METADATA,
        *before(PROVIDERS.columns),
        *after(PROVIDERS.columns),
    ]
    return {
        "roster/meta.dat": [
            "\t",
            make_roster_header(ROSTER_COLUMNS[:8], " ,\t"),
            "a comment",
        ],
        "roster/in1/meta.dat": [make_roster_header(ROSTER_COLUMNS[:8])],
        "roster/in2/meta.dat": [make_roster_header(ROSTER_COLUMNS[:0:-1])],
        "roster/in3/meta.dat": ["op,SEQ,a.b,`c`,post_state,post_road,x"],
        "roster/none/meta.dat": [" "],
        "roster/none/other.dat": ["a,b"],
        "provider/meta.csv": [
            "",
            "column|length",
            *(f"{name}|8" for name in provider_columns),
            " ",
        ],
        "policy/meta.csv": ["column", *(f"field.{i}" for i in range(POLICY_WIDTH))],
        "retired/meta.dat": ["a,,A, ,é,É,a.b,"],
        "retired/meta.csv": ["column", "|1", " a", "a|2", "A"],
        "retired/notes.txt": ["a,b"],
    }
