"""Tests for the command-line interface."""

import pytest

from tests.support import assert_matches_sql, read_csv_rows
from wellatlas.catalog import all_jobs
from wellatlas.cli import main
from wellatlas.sql_text import load_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_saves_and_prints_job_result(spark, sample_dir, tmp_path, capsys):
    output_args = ["--output-dir", str(tmp_path), "--save-result", f"{tmp_path}/result"]
    main(["run", "regional_scorecard", sample_dir, *output_args])
    assert "Europe" in capsys.readouterr().out
    regions = [row[0] for row in read_csv_rows(tmp_path / "regional_scorecard")[1:]]
    assert regions == sorted(regions) and "Europe" in regions
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(saved_df, load_sql("regional_scorecard"), sample_dir)


@pytest.mark.usefixtures("spark")
def test_run_rejects_unsupported_or_missing_options(sample_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "wellness_by_region", sample_dir, "--load-id", "x"])
    assert "load_id" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", "fetch_indicators_live", sample_dir])
    assert "service_url" in capsys.readouterr().err
