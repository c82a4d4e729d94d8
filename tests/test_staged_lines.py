"""The check of staged lines against the files they came from."""

from __future__ import annotations

from paysift.plans.staged_lines import compare_lines
from paysift.sources.lines import read_text_lines

COLUMNS = "source_file string, line_no bigint, value string"


def test_every_line_of_either_side_gets_a_status(spark):
    found = spark.createDataFrame([("a", 1, "x"), ("a", 2, "Y"), ("a", 3, ""), ("b", 1, "x")], COLUMNS)
    staged = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 3, ""), ("a", 4, "z")], COLUMNS)
    assert {tuple(r) for r in compare_lines(found, staged).collect()} == {
        ("a", 1, "x", "same"), ("a", 2, "Y", "different"), ("a", 3, "", "same"),
        ("a", 4, None, "table_only"), ("b", 1, "x", "file_only"),
    }


def test_lines_read_from_a_file_keep_their_numbers(spark, tmp_path):
    # Made-up lines with every line end and a byte-order mark.
    (tmp_path / "export.csv").write_bytes("﻿1,2\r\n\r\n3,4\r5, 6\n7".encode())
    found = read_text_lines(spark, str(tmp_path))
    staged = found.select("source_file", "line_no", "value")
    rows = compare_lines(found, staged).orderBy("line_no").collect()
    assert [(r["line_no"], r["value"], r["status"]) for r in rows] == [
        (1, "1,2", "same"), (2, "", "same"), (3, "3,4", "same"), (4, "5, 6", "same"), (5, "7", "same")]
