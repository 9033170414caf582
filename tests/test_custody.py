"""Tests for event publishing, file archiving and erasure. All records and people are synthetic."""

import json
import shutil

import pytest
from pyspark.sql.functions import col, lit, overlay

from changewright.jobs import packs
from changewright.jobs.erasure import ErasureResult, erase_job
from changewright.jobs.events import publish_events_job
from changewright.jobs.packs import pack_files_job, read_index, restore_files_job
from changewright.sinks.versioned import VersionedTable
from tests import logs
from tests.logs import ITEMS, make_changes_df
from tests.support import to_multiset, make_df, md5

FILES = {
    "in1/a b.csv": b"\xef\xbb\xbfx|y\r\n\r\nno line end",
    "in1/b.csv": bytes(range(256)) * 9,
    "in1/c.csv.gz": b"not really compressed\n",
    **{f"in2/{n}.csv": b"the same\n" * 5 for n in range(10)},
}
PEOPLE = [
    (1, "U", "a", '"b" '),
    (2, "U", "c", "b"),
    (3, "X", "c", "other"),
    (4, "I", None, "other"),
    (5, "U", " ", "B"),
]
BILLS = [(1, "c", "secret", "other", "kept", 5), (2, None, "kept", "z", "secret", 6)]
BILL_SCHEMA = "seq long, pre_no string, pre_note string, post_no string, post_note string, sum int"


def test_events_have_per_channel_offsets_and_can_be_resumed(
    spark, tmp_path, either_plan
):
    edge_case_image = ("key", "", None, "a\\n\x01\u2028é\U0001f600")
    changed_at = logs.START.replace(microsecond=123_456)
    log = [
        *logs.random_log(5),
        logs.Change(10**12, changed_at, "D", edge_case_image, logs.NULL_IMAGE, 1),
    ]
    output = tmp_path / "published"
    published = publish_events_job(make_changes_df(spark, log), ITEMS, 3, str(output))

    expected = {channel: [] for channel in range(3)}
    for change in sorted({change for change in log if change.op in ("I", "U", "D")}):
        key = (change.post if change.op == "I" else change.pre)[:2]
        digest = md5("~".join("null" if part is None else part for part in key))
        expected[int(digest[:8], 16) % 3].append(change.seq)
    for channel, seqs in expected.items():
        events_per_file = [
            [
                (event["event_no"], event["seq"])
                for event in map(json.loads, file.open("rb"))
            ]
            for file in output.glob(f"events/channel={channel}/*.json")
        ]
        assert all(events == sorted(events) for events in events_per_file)
        assert sorted(sum(events_per_file, [])) == list(enumerate(seqs))
    assert to_multiset(published.offsets()) == to_multiset(
        (n, len(seqs) - 1) for n, seqs in expected.items()
    )
    assert [event.seq for event in published.resume(1, 7).collect()] == expected[1][7:]
    last_event = published.events().filter(col("seq") == 10**12).first()
    assert (last_event.changed_at, tuple(last_event.before), last_event.after) == (
        changed_at,
        edge_case_image,
        None,
    )
    with pytest.raises(FileExistsError):
        publish_events_job(make_changes_df(spark, log), ITEMS, 3, str(output))


@pytest.fixture
def directories(tmp_path):
    for path, content in FILES.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    return [tmp_path / "in1", tmp_path / "in2"]


def test_restore_is_byte_exact_and_reads_only_required_packs(
    spark, tmp_path, directories
):
    archive = tmp_path / "archive"
    index = sorted(
        pack_files_job(spark, directories, str(archive), pack_bytes=200).collect()
    )
    assert [file.pack_no for file in index] == [0, 0, 1, 1, 1, 1, 1, 2, 2, 2, 2, 3, 3]
    assert len(list(archive.glob("packs/*/*.parquet"))) == 4

    for file in archive.glob("packs/pack_no=[23]/*.parquet"):
        file.write_bytes(b"deliberately damaged for the test")
    restore_files_job(
        spark, str(archive), [file.path for file in index[:3]], f"{tmp_path}/back"
    )
    restore_root = tmp_path / "back" / tmp_path.relative_to("/")
    restored = {
        str(file.relative_to(restore_root)): file.read_bytes()
        for file in restore_root.glob("*/*")
    }
    assert restored == dict(list(FILES.items())[:3])
    assert all(
        (tmp_path / path).read_bytes() == content for path, content in FILES.items()
    )
    with pytest.raises(FileNotFoundError, match="holds no other.csv"):
        restore_files_job(spark, str(archive), ["other.csv"], f"{tmp_path}/more")


def test_archive_is_not_committed_if_verification_fails(
    spark, tmp_path, directories, monkeypatch
):
    read_packs = packs._read_packs
    corrupted_columns = {"content": overlay("content", lit(b"?"), 1)}
    monkeypatch.setattr(
        packs,
        "_read_packs",
        lambda *args: read_packs(*args).withColumns(corrupted_columns),
    )
    with pytest.raises(ValueError, match="does not read back as it was"):
        pack_files_job(spark, directories, f"{tmp_path}/archive")
    with pytest.raises(FileNotFoundError, match="no complete archive"):
        read_index(spark, f"{tmp_path}/archive")


def test_erasure_follows_key_changes_and_deletes_old_data_files(
    spark, tmp_path, monkeypatch
):
    def run_erasure(table):
        keys_df = make_df(spark, [(" a",), ("z",), (None,)], "no string")
        return erase_job(table, keys_df, "people", "no", cleared=["note"])

    store = VersionedTable(spark, f"{tmp_path}/store")
    tables = {
        "people": make_df(
            spark, PEOPLE, "seq long, op string, pre_no string, post_no string"
        ),
        "bills": make_df(spark, BILLS * 2, BILL_SCHEMA),
        "unload": make_df(
            spark, [("b", "secret"), ("B", "kept")], "no string, note string"
        ),
        "unrelated": spark.range(3),
    }
    store.commit(append=tables)
    shutil.copytree(tmp_path / "store", tmp_path / "older")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "_publish", lambda *_: 1 / 0)
        run_erasure(store)
    assert to_multiset(store.read("people")) == to_multiset(PEOPLE)

    zero_counts = dict.fromkeys(tables, 0)
    assert run_erasure(store) == ErasureResult(
        zero_counts | {"people": 3}, zero_counts | {"bills": 4, "unload": 1}, []
    )
    assert to_multiset(store.read("people")) == to_multiset(PEOPLE[3:])
    assert to_multiset(store.read("bills")) == to_multiset(
        [(1, None, None, "other", "kept", 5), (2, None, "kept", None, None, 6)] * 2
    )
    assert to_multiset(store.read("unload")) == to_multiset(
        [(None, None), ("B", "kept")]
    )
    assert len(list(tmp_path.glob("store/data/*"))) == len(tables)
    assert (
        run_erasure(store) == ErasureResult(zero_counts, zero_counts, [])
        and store.latest.number == 2
    )

    # Data written by an earlier run is reported but not deleted; its owner must remove it.
    assert len(run_erasure(VersionedTable(spark, f"{tmp_path}/older")).left_behind) == 3
