import pytest

from changewright.layout import Mode, RecordLayout, SourceTable


@pytest.mark.parametrize(
    ("width", "slice_start", "other_key", "insert_key"),
    [
        (10, 4, 4, 4),
        (12, 5, 5, 6),
        (16, 7, 7, 10),
        (17, 7, 7, 10),
        (2364, 1181, 1181, 2358),
    ],
)
def test_midpoint_positions(width, slice_start, other_key, insert_key):
    layout = RecordLayout(width, key_count=2)
    assert layout.kept_positions == [0, 1, 2, 3, *range(slice_start, width)]
    assert list(layout.other_key_positions) == [other_key, other_key + 1]
    assert list(layout.insert_key_positions) == [insert_key, insert_key + 1]


def test_image_positions():
    layout = RecordLayout(18, mode="images", key_count=2)
    assert layout.kept_positions == [0, 1, 2, 3, *range(11, 18)]
    assert list(layout.other_key_positions) == [4, 5]
    assert list(layout.insert_key_positions) == [11, 12]


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"width": 9}, "overlap"),
        ({"width": 5, "metadata_width": 2}, "below 6"),
        ({"width": 18, "key_count": 0}, "at least 1"),
        ({"width": 18, "key_count": 7}, "runs past"),
        ({"width": 17, "mode": Mode.IMAGES}, "two equal images"),
        ({"width": 4, "mode": Mode.IMAGES}, "two equal images"),
        ({"width": 18, "mode": Mode.IMAGES, "key_count": 8}, "runs past"),
        ({"width": 18, "metadata_width": 2, "key_count": 1}, "operation code"),
        ({"width": 18, "mode": "halves"}, "not a valid Mode"),
    ],
)
def test_invalid_layouts_are_rejected(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        RecordLayout(**settings)


def test_key_can_end_at_last_field():
    assert RecordLayout(18, key_count=6).insert_key_positions[-1] == 17
    assert (
        RecordLayout(18, mode=Mode.IMAGES, key_count=7).insert_key_positions[-1] == 17
    )


@pytest.mark.parametrize(
    ("key", "values"), [((), ("a",)), (("id",), ("Seq",)), (("row_id",), ())]
)
def test_source_table_rejects_empty_key_and_reserved_column_names(key, values):
    with pytest.raises(ValueError):
        SourceTable(key, values)


def test_source_table_selects_subset_of_value_columns():
    table = SourceTable(("id",), ("a", "b"))
    assert table.only("b").columns == ("id", "b")
    with pytest.raises(ValueError, match="not value columns"):
        table.only("c")
