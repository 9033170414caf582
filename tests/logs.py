"""Synthetic change logs and a record-by-record reference replay for testing the operators."""

import random
from collections import namedtuple
from datetime import datetime, timedelta

from changewright.layout import SourceTable
from tests.support import make_df

ITEMS = SourceTable(key=("order_no", "line_no"), values=("status", "amount"))

CHANGE_SCHEMA = (
    "seq bigint, changed_at timestamp_ntz, op string, db_user string, "
    "pre_order_no string, pre_line_no string, pre_status string, pre_amount string, "
    "post_order_no string, post_line_no string, post_status string, post_amount string, "
    "file_id bigint"
)
UNLOAD_SCHEMA = (
    "row_id bigint, order_no string, line_no string, status string, amount string"
)

START = datetime(2024, 3, 8)
NULL_IMAGE = (None, None, None, None)
HOT_KEY = ("hot", "1")

Change = namedtuple("Change", "seq changed_at op pre post file_id")
Stored = namedtuple("Stored", "values seq changed_at")


def random_log(seed: int, size: int = 400) -> list[Change]:
    """Generate a shuffled change log that covers common edge cases.

    Includes a hot key, duplicates, null keys, key changes, missing records and invalid op codes.
    Commit times only roughly follow `seq` and span the start of daylight saving time.
    """
    rng = random.Random(seed)
    last_values_by_key, changes = {}, []
    for seq in sorted(rng.sample(range(-50, 50 * size), size)):
        op = rng.choice(["I", "I", "U", "U", "U", "U", "D", "D", "u", None])
        old_key = _random_key(rng)
        new_key = old_key if rng.random() < 0.8 else _random_key(rng)
        old_values = last_values_by_key.get(old_key) if rng.random() < 0.8 else None
        pre = NULL_IMAGE if op == "I" else old_key + (old_values or _random_values(rng))
        post = NULL_IMAGE if op == "D" else new_key + _random_values(rng)
        last_values_by_key[new_key] = post[2:]
        changed_at = START + timedelta(minutes=20 * len(changes) + rng.randint(0, 90))
        changes.append(Change(seq, changed_at, op, pre, post, rng.randint(1, 12)))
    changes += rng.choices(changes, k=size // 10) + [rng.choice(changes)] * (size // 10)
    rng.shuffle(changes)
    return changes


def random_unload(seed: int, size: int = 30) -> list[tuple]:
    rng = random.Random(-seed)
    row_ids = rng.sample(range(999), size)
    return [(row_id, *_random_key(rng), *_random_values(rng)) for row_id in row_ids]


def _random_key(rng):
    if rng.random() < 0.35:
        return HOT_KEY
    return rng.choice([*"abcdefghijklmnopqrstA", None]), rng.choice(
        ["1", "1", "1", "2", "2", None]
    )


def _random_values(rng):
    return rng.choice(["new", "paid", "PAID", None]), rng.choice(
        ["1", "2.50", "-7.1", "n/a", None]
    )


def change_rows(changes: list[Change]) -> list[tuple]:
    return [
        (c.seq, c.changed_at, c.op, "clerk", *c.pre, *c.post, c.file_id)
        for c in changes
    ]


def make_changes_df(spark, changes: list[Change]):
    return make_df(spark, change_rows(changes), CHANGE_SCHEMA)


def make_unload_df(spark, unload: list[tuple]):
    return make_df(spark, unload, UNLOAD_SCHEMA)


def in_order(changes: list[Change]) -> list[Change]:
    return sorted(set(changes), key=lambda change: change.seq)


def load(unload) -> dict:
    rows = sorted(unload, key=lambda row: row[0])
    return {
        row[1:3]: Stored(row[3:], None, None) for row in rows if None not in row[1:3]
    }


def apply(table: dict, change: Change) -> dict:
    """Return a copy of the table with one change record applied."""
    table = dict(table)
    if change.op in ("U", "D"):
        table.pop(change.pre[:2], None)
    if change.op in ("I", "U") and None not in change.post[:2]:
        table[change.post[:2]] = Stored(change.post[2:], change.seq, change.changed_at)
    return table


def steps(changes, unload=()):
    """Yield each change record with the table state before and after it is applied."""
    table = load(unload)
    for change in in_order(changes):
        after = apply(table, change)
        yield change, table, after
        table = after


def expected_table(changes, unload=()) -> dict:
    table = load(unload)
    for change in in_order(changes):
        table = apply(table, change)
    return table


def expected_rows(changes, unload=()) -> list[tuple]:
    return [
        (*key, *row.values, row.seq)
        for key, row in expected_table(changes, unload).items()
    ]


def versions(changes, unload=()) -> list[tuple]:
    """Return (key, row, closing change) for each row version, with None for current versions."""
    closed_versions = [
        (key, row, change)
        for change, before, after in steps(changes, unload)
        for key, row in before.items()
        if after.get(key) != row
    ]
    return closed_versions + [
        (key, row, None) for key, row in expected_table(changes, unload).items()
    ]
