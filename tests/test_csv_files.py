"""Tests for reading CSV files. The malformed lines are synthetic."""

import random
import re
from itertools import product

import pytest

from innledger.plans import load
from innledger.plans.staging import stage_csv_folder, get_staging_outcomes
from innledger.schema.operational import COUNTRIES
from innledger.session import session_settings
from innledger.sources.csv_files import read_csv_folder, write_csv
from innledger.sources.csv_lines import read_lines
from innledger.sources.layers import operational_layer
from innledger.sources.scratch import Scratch
from tests.support import make_df, collect_sorted_rows


def parse_sequentially(content, n_fields):
    """Parse CSV text sequentially and return each record's start line, line count and raw text."""
    field_pattern = r'("([^"]|"")*"|[^",\r\n]*)'
    lines = re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", content)
    odd_quote_indices = [
        index for index, line in enumerate(lines) if line.count('"') % 2
    ]
    next_odd_quote_index, index, records = (
        dict(zip(odd_quote_indices, odd_quote_indices[1:])),
        1,
        [],
    )
    while index < len(lines):
        span = lines[index : next_odd_quote_index.get(index, index) + 1]
        if not re.fullmatch(
            ",".join([field_pattern] * n_fields), "".join(span).rstrip("\r\n")
        ):
            span = span[:1]
        records.append((index + 1, len(span), "".join(span).rstrip("\r\n")))
        index += len(span)
    return records


def read_country_records(spark, folder):
    return read_csv_folder(spark, str(folder), [COUNTRIES], Scratch(spark, "csv"))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ["", "\n", "\r", '"', ",", " ", "\t", "#", "\\", "\0", "NULL", "😀"]
    tokens += ["\ufeff", "\uffff"]
    texts = [None, *map("".join, product(tokens, repeat=3))]
    source_df = make_df(spark, COUNTRIES, *((text, text) for text in texts))
    write_csv(source_df, str(tmp_path), COUNTRIES)
    reloaded_df = read_country_records(spark, tmp_path)
    assert collect_sorted_rows(
        reloaded_df.selectExpr("fields[0]", "fields[1]")
    ) == collect_sorted_rows(source_df)


@pytest.mark.parametrize("block_size", ["128m", "500"])
def test_parsing_is_independent_of_block_size(spark, tmp_path, as_if_large, block_size):
    rng = random.Random(5)
    lines = [
        "a,b",
        'a,"b',
        'c"',
        '"',
        'a,"',
        'x","y',
        '40" tv,b',
        "",
        'a,"b""c"',
        "plain",
        '""',
    ]
    files = {
        "chain": 'h\n1,"x\na,"\n2,"\nb"\n',
        "long": 'h\n1,"' + "é,\n" * 900 + '"\n',
    }
    files["bare"] = "h"
    for index, line_endings in enumerate(
        (["\n"], ["\r\n"], ["\r"], ["\r", "\r\n", "\n"])
    ):
        body = "".join(rng.choice(lines) + rng.choice(line_endings) for _ in range(400))
        files[f"[{index}] ended"] = (
            f'head"er{line_endings[0]}a,b{line_endings[0]}{body}'
        )
        files[f"[{index}] open"] = f"{line_endings[0]}a,b{line_endings[0]}{body}a,b"
    (tmp_path / "countries.csv").mkdir()
    for name, content in files.items():
        (tmp_path / "countries.csv" / name).write_bytes(content.encode())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        records = read_country_records(spark, tmp_path)
    name = "url_decode(substring_index(file_name, '/', -1))"
    actual = collect_sorted_rows(
        records.selectExpr(name, "line_no", "line_count", "raw_text")
    )
    assert actual == sorted(
        (n, *record) for n in files for record in parse_sequentially(files[n], 2)
    )


def test_large_file_without_line_feeds_is_read_in_blocks(spark, tmp_path):
    (tmp_path / "countries.csv").write_bytes(b"a,b\r" * 1000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, str(tmp_path / "countries.csv"))
        assert (lines.count(), lines.select("file_offset").distinct().count()) == (
            1000,
            8,
        )


def test_fields_map_by_position_and_every_line_is_staged_or_quarantined(
    spark, tmp_path
):
    lines = [
        "any,header",
        'A,"x, ""y"""',
        'B,""',
        'B,""',
        "C,",
        "D",
        "E,1,2",
        'F,"Odd"x',
    ]
    (tmp_path / "countries.csv").write_bytes("\r\n".join(lines).encode())
    for _ in range(2):
        staging = stage_csv_folder(spark, str(tmp_path), str(tmp_path / "staging"))
    assert collect_sorted_rows(staging["countries"]) == [
        ("A", 'x, "y"'),
        ("B", ""),
        ("B", ""),
    ]
    expected_outcomes = ["staged"] * 3 + ["invalid"] + ["malformed"] * 3
    actual = collect_sorted_rows(
        get_staging_outcomes(staging), "line_no", "raw_text", "outcome"
    )
    assert actual == list(zip(range(2, 9), lines[1:], expected_outcomes))


@pytest.mark.parametrize(
    "whole_files, loaded, refused", [(False, 100, 1), (True, 0, 101)]
)
def test_unclosed_quote_does_not_drop_other_rows(
    spark, tmp_path, whole_files, loaded, refused
):
    lines = [f"Y{n},Type {n},2,plain" for n in range(99)] + ['Z,Last,2,"two\nlines"']
    lines.insert(10, 'X,Odd,2,"never closed')
    (tmp_path / "room_types.csv").write_text("\n".join(["header", *lines]))
    load.load_csv_folder(
        spark, str(tmp_path), str(tmp_path / "layer"), whole_files=whole_files
    )
    layer = operational_layer(spark, str(tmp_path / "layer"))
    assert (layer["room_types"].count(), load.quarantine(layer).count()) == (
        loaded,
        refused,
    )


def test_folder_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_country_records(spark, tmp_path)
