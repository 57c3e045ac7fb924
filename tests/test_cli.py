"""The command-line revenue report."""

import os
import tempfile

import pytest

from tripkit.plans.submit import main


def test_missing_argument_stops_before_writing(spark):
    out = tempfile.mkdtemp() + "/report"
    with pytest.raises(SystemExit):
        main(["--input_green", "x", "--output", out], spark)
    assert not os.path.exists(out)


def test_unreadable_input_stops_before_writing(spark):
    out = tempfile.mkdtemp() + "/report"
    with pytest.raises(Exception):
        main(["--input_green", "/nonexistent/green/*/", "--input_yellow", "/nonexistent/y/*/", "--output", out], spark)
    assert not os.path.exists(out)


def test_report_written(spark, sf0001):
    out = tempfile.mkdtemp() + "/report"
    main(["--input_green", f"{sf0001}/green_trips.parquet", "--input_yellow", f"{sf0001}/yellow_trips.parquet", "--output", out], spark)
    assert spark.read.parquet(out).count() > 0
