"""A folder of harvest files with differing headers. All records are made up."""

import os

import pytest

from buzzlens.schemas import TWEET_COLUMNS
from buzzlens.sources.harvest import RECORD_COLUMNS, load_harvest_files, read_harvest_files


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_columns_are_bound_by_each_files_header(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "a.csv", 'id_str,username,full_text\n1,ann," two\nlines, ""quoted"" "\n2,,""\n')
    _write(folder, "b + c%20.csv", "username,other,id_str\nbob,x,3\nNA,y, 4\n\"\",z,5\n")
    _write(folder, "c[1].csv", "id_str,username,full_text\n6,cy,t\n")
    _write(folder, "header only.csv", "id_str\n")
    _write(folder, "empty.csv", "")
    table = load_harvest_files(spark, folder, os.path.join(scratch, "records"))
    assert table.columns == RECORD_COLUMNS
    assert sorted(map(tuple, table.select("drop_file", "line_no", "id_str", "username", "full_text").collect())) == [
        ("a.csv", 1, "1", "ann", ' two\nlines, "quoted" '),
        ("a.csv", 2, "2", None, ""),
        ("b + c%20.csv", 1, "3", "bob", None),
        ("b + c%20.csv", 2, " 4", "NA", None),
        ("b + c%20.csv", 3, "5", "", None),
        ("c[1].csv", 1, "6", "cy", "t"),
    ]


def test_no_files_and_repeated_columns(spark, scratch):
    os.makedirs(os.path.join(scratch, "none"))
    assert read_harvest_files(spark, os.path.join(scratch, "none")).count() == 0
    _write(os.path.join(scratch, "twice"), "a.csv", ",".join([*TWEET_COLUMNS, "id_str"]) + "\n")
    with pytest.raises(ValueError, match="twice"):
        read_harvest_files(spark, os.path.join(scratch, "twice"))
