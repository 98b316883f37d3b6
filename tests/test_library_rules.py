"""Static guards on the library source: no Python UDFs and no hard-coded data folders."""

from __future__ import annotations

import pathlib
import re

import cadence

ROOT = pathlib.Path(cadence.__file__).parent
# Corpus operators in cadence/llm may use Arrow batches; everything else stays inside Spark.
SOURCES = sorted(p for p in ROOT.glob("**/*.py") if "llm" not in p.relative_to(ROOT).parts)


def test_no_python_udfs():
    pattern = re.compile(r"\b(pandas_udf|udf|mapInPandas|applyInPandas)\s*\(")
    offenders = [str(p) for p in SOURCES if pattern.search(p.read_text())]
    assert offenders == []


def test_no_hard_coded_data_folders():
    pattern = re.compile(r"/root/|testdata|sf0\.")
    offenders = [str(p) for p in SOURCES if pattern.search(p.read_text())]
    assert offenders == []


def test_no_driver_collection_of_row_tables():
    # toPandas would move a whole table to the driver; the library never needs it.
    offenders = [str(p) for p in SOURCES if "toPandas(" in p.read_text()]
    assert offenders == []
