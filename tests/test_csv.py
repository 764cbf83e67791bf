"""Tests for CSV parsing, conversion and export. All malformed lines and edge cases are synthetic."""

import csv
import gzip
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.queries.common_sql import NUMBER_PATTERN
from flowsentry.schema import MissingColumnsError
from flowsentry.sources.csv_conversion import convert_csv
from flowsentry.sources.csv_export import read_exported_csv, write_csv
from flowsentry.sources.csv_lines import (
    CsvFormat,
    parse_lines,
    read_lines,
    rejected_lines,
)
from flowsentry.sources.registry import Dataset, select_datasets, load_registry
from tests.awkward_tables import EDGE_CASE_NUMBERS, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_df, collect_sorted

FIELDS = st.text('a ,;"\\é#', max_size=5)


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "line string")


def convert(spark, folder, lines, **options):
    (folder / "flows.csv").write_text("\n".join(lines))
    paths = (str(folder / name) for name in ("flows.csv", "table", "rejected"))
    return convert_csv(spark, *paths, **options)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(FIELDS, FIELDS, FIELDS), min_size=40, max_size=80),
    st.sampled_from(",;"),
)
def test_parse_lines_matches_python_csv_reader_on_well_formed_input(
    spark, records, delimiter
):
    def format_field(field):
        needs_quotes = delimiter in field or '"' in field or len(field) == 3
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    lines = [delimiter.join(map(format_field, record)) for record in records]
    csv_format = CsvFormat(delimiter.join("XYZ"), delimiter)
    parsed_df = parse_lines(
        make_lines_df(spark, lines), csv_format, dict.fromkeys("xyz", "string")
    )
    reader = csv.reader(lines, delimiter=delimiter)
    expected = [tuple(field or None for field in fields) for fields in reader]
    assert collect_sorted(parsed_df) == sorted(expected, key=repr)


def test_malformed_lines_are_rejected_with_reason(spark):
    valid_lines = ["a,b", "", ",", '"1,2",3', '"""",""']
    malformed_lines = {
        "1": ("too_few_fields", 1),
        '"1,2"': ("too_few_fields", 1),
        "1,2,": ("too_many_fields", 3),
        '1,"2': ("bad_quotes", None),
        '1,2"': ("bad_quotes", None),
        '1,"2" ': ("bad_quotes", None),
    }
    rejected_df = rejected_lines(
        make_lines_df(spark, [*valid_lines, *malformed_lines]), CsvFormat("a,b")
    )
    assert {
        row.line: (row.reason, row.field_count) for row in rejected_df.collect()
    } == malformed_lines


def test_failed_cast_yields_null_and_keeps_row(spark):
    lines = [" +7 ,1e3", "7.0,1d", "9223372036854775808,-INF", "x,0x10"]
    parsed_df = parse_lines(
        make_lines_df(spark, lines), CsvFormat("N,R"), {"r": "double", "n": "bigint"}
    )
    assert collect_sorted(parsed_df) == [
        (-math.inf, None),
        (1000.0, 7),
        (None, None),
        (None, None),
    ]


def test_long_fields_are_not_truncated(spark):
    field = 'a"b,' * 50_000
    line = '1,"' + field.replace('"', '""') + '"'
    parsed_df = parse_lines(
        make_lines_df(spark, [line]), CsvFormat("n,text"), {"text": "string"}
    )
    assert collect_sorted(parsed_df) == [(field,)]


def test_declared_column_missing_from_header_raises(spark):
    with pytest.raises(MissingColumnsError, match="absent"):
        parse_lines(
            make_lines_df(spark, []),
            CsvFormat("a,b"),
            {"a": "string", "absent": "bigint"},
        )


def test_schema_inference_uses_all_valid_lines_and_ignores_rejected_lines(
    spark, tmp_path
):
    lines = ["whole,real,text,huge,empty,late", *["1,2,3,4,,"] * 2000, "x,x,x"]
    lines.append('" -5",nan,n/a,9223372036854775808,"",8')
    conversion = convert(spark, tmp_path, lines)
    column_types = [dtype for _, dtype in conversion.table.dtypes]
    assert column_types == ["bigint", "double", "string", "double", "string", "bigint"]
    last_row = conversion.table.where("late = 8").first()
    assert repr(tuple(last_row)) == repr((-5, math.nan, "n/a", 2.0**63, None, 8))
    assert (conversion.table.count(), conversion.rejected_lines) == (2001, 1)
    quarantined_rows = collect_sorted(spark.read.parquet(str(tmp_path / "rejected")))
    assert quarantined_rows == [("flows.csv", "x,x,x", "too_few_fields", 3)]


@pytest.mark.parametrize("delimiter", [",", "e", "0"])
def test_single_value_in_last_row_determines_inferred_type(spark, tmp_path, delimiter):
    values = [
        *EDGE_CASE_NUMBERS,
        "1.5E7",
        "12345678901234567890",
        "1" * 18,
        "fe80::1",
        'say "1"',
    ]
    header = delimiter.join("c" * length for length in range(1, len(values) + 1))
    last_line = delimiter.join('"' + value.replace('"', '""') + '"' for value in values)
    lines = [*[delimiter.join("7" * len(values))] * 600, last_line]
    conversion = convert(
        spark, tmp_path, lines, csv_format=CsvFormat(header, delimiter)
    )

    def infer_type(value):
        if (
            re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII)
            and -(2**63) <= int(value) < 2**63
        ):
            return "bigint"
        return "double" if re.fullmatch(NUMBER_PATTERN, value, re.ASCII) else "string"

    assert [dtype for _, dtype in conversion.table.dtypes] == [
        infer_type(value) for value in values
    ]


@pytest.mark.parametrize(
    ("options", "codec"), [({}, "SNAPPY"), ({"compression": "zstd"}, "ZSTD")]
)
def test_compression_is_configurable_and_defaults_to_snappy(
    spark, tmp_path, options, codec
):
    convert(spark, tmp_path, ["a;b", "1;2"], **options)
    [part_file] = (tmp_path / "table").glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == codec


def test_read_lines_handles_bom_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes("a,b\r\n1,2\r\n".encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a,b\n3,4\n"))
    lines_df = read_lines(spark, str(tmp_path))
    parsed_df = parse_lines(
        lines_df, CsvFormat("a,b"), {"a": "bigint", "b": "bigint"}, ["file_name"]
    )
    assert collect_sorted(parsed_df) == [("packed.csv.gz", 3, 4), ("windows.csv", 1, 2)]


@pytest.mark.parametrize(
    ("delimiter", "header"), [(",", True), (";", False), ("\t", True)]
)
def test_export_round_trip_is_lossless(spark, tmp_path, delimiter, header):
    texts = [*EDGE_CASE_TEXTS, None, "a\nb", "a\r\nb", "a\tb", "x" * 30_000]
    doubles = [math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324, None]
    rows = [(2**63 - 1, text, double) for text in texts for double in doubles]
    df = make_df(spark, [*rows, (None, None, None)], "n bigint, text string, x double")
    write_csv(df.limit(3), str(tmp_path), delimiter=delimiter, header=header)
    write_csv(df, str(tmp_path), delimiter=delimiter, header=header)
    reloaded_df = read_exported_csv(spark, str(tmp_path), df.schema, delimiter, header)
    assert_same_rows(reloaded_df, df, tolerance=0)


@pytest.mark.parametrize("delimiter", ["", ",,", '"', "\n"])
def test_invalid_delimiter_raises(delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        CsvFormat("a", delimiter)


def test_key_only_registry_infers_csv_format_from_files(spark, tmp_path):
    (tmp_path / "lab").mkdir()
    (tmp_path / "lab" / "monday.csv").write_text("A;B,C;Label\n1;2;0\n")
    keys_df = make_df(spark, [("lab",)], "dataset string")
    registry = load_registry(keys_df, str(tmp_path))
    assert registry == [Dataset("lab", "lab", "lab", CsvFormat("A;B,C;Label", ";"))]
    assert (
        select_datasets(registry, "all") == select_datasets(registry, "lab") == registry
    )
    with pytest.raises(ValueError, match="unknown dataset 'Lab'"):
        select_datasets(registry, "Lab")
    with pytest.raises(ValueError, match="no csv_header"):
        load_registry(keys_df)
    with pytest.raises(ValueError, match="twice"):
        load_registry(keys_df.union(keys_df), str(tmp_path))
