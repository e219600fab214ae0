"""The command line runs steps in-process and reports failure by exit status."""

from __future__ import annotations

from chiptime import cli


def test_bronze_step_succeeds(spark, sf_tiny, scratch):
    assert cli.main(["bronze", "25km", "--input", sf_tiny, "--output", scratch]) == 0
    assert spark.read.parquet(f"{scratch}/bronze/25km/excel_25k").count() > 0


def test_unknown_route_fails(sf_tiny, scratch):
    assert cli.main(["bronze", "3KM", "--input", sf_tiny, "--output", scratch]) == 1


def test_missing_input_fails(scratch):
    assert cli.main(["all", "--input", f"{scratch}/nowhere", "--output", scratch]) == 1
