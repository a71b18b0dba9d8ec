"""Tests for file ingestion and CSV output. The corrupt files are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import samples
from tests.support.frames import table, to_sorted_tuples
from visitprep.sources.deliveries import UnreadableFileError, open_files
from visitprep.sources.workbooks import parse_workbook, read_workbooks

COLUMN_TYPES = {"id": "bigint", "note": "string"}


@pytest.mark.parametrize("stream_from", [0, 10_000])
def test_parse_workbook_returns_stored_value_for_every_cell_type(
    monkeypatch, stream_from
):
    monkeypatch.setattr("visitprep.sources.workbooks._STREAM_FROM_BYTES", stream_from)
    shared_strings = "<si><t>plain</t></si><si><r><t>two </t></r><r><rPr><b/></rPr><t>runs</t></r><rPh><t>aid</t></rPh></si>"
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c t="s"><v>1</v></c></row>
        <row r="4"><c r="B4"><v>41.0</v></c><c t="e"><v>#REF!</v></c><c t="b"><v>1</v></c><c/></row>
        <row><c t="str"><f>A1</f><v>cached</v></c><c r="AA5" t="inlineStr"><is><r><t> far </t></r></is></c></row>"""
    assert parse_workbook(samples.workbook_from_xml(rows_xml, shared_strings)) == (
        ["plain", "two runs"],
        [(4, [None, "41.0", None, "1", None]), (5, ["cached", *[None] * 25, " far "])],
    )


@pytest.mark.parametrize(
    "rows",
    [
        "<row>",
        '<row><c t="s"><v>5</v></c></row>',
        '<row r="x"/>',
        '<row><c r="ZZZZZZZ1"/></row>',
    ],
)
def test_malformed_sheet_raises_unreadable_file_error(rows):
    with pytest.raises(UnreadableFileError):
        parse_workbook(samples.workbook_from_xml('<row r="1"/>' + rows))


@settings(max_examples=1500, deadline=None, database=None)
@given(st.data())
def test_fuzzed_workbook_parses_correctly_or_raises_unreadable_file_error(data):
    body = bytearray(samples.build_workbook([["id"], [1]]))
    offset = data.draw(st.integers(0, len(body) - 1))
    body[offset : offset + data.draw(st.integers(0, 4))] = data.draw(
        st.binary(max_size=4)
    )
    try:
        assert parse_workbook(bytes(body)) == (["id"], [(2, ["1"])])
    except UnreadableFileError:
        pass


def test_workbooks_are_numbered_by_path_and_bad_files_are_rejected_with_reason(
    any_spark, tmp_path
):
    files = {
        "a b.xlsx": samples.build_workbook(
            [["note", "id", "note"], ["first", 1, "second"], ["NA"], [None, "x"]]
        ),
        "b.xlsx": b"not a workbook",
        "later/c.xlsx": samples.build_workbook([["id"], [2]]),
        "readme.txt": b"ignored",
    }
    (tmp_path / "later").mkdir()
    for name, body in files.items():
        (tmp_path / name).write_bytes(body)
    result = read_workbooks(open_files(any_spark, str(tmp_path), ".xlsx"), COLUMN_TYPES)
    assert to_sorted_tuples(result.records) == [(1, 2, 1, "first"), (1, 4, None, None)]
    assert to_sorted_tuples(result.rejects.select("file_id", "problem", "detail")) == [
        (2, "unreadable", "BadZipFile: File is not a zip file"),
        (3, "bad_header", "lacks note"),
    ]
