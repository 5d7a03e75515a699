import pytest

from modelyard import catalog, cli


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for job_name in catalog.get_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_options_are_parsed_by_type():
    arguments = "prediction_filtered_recent --data-dir in --start null --model-version 7 --limit 03"
    options = vars(cli.build_parser().parse_args(arguments.split()))
    assert (options["start"], options["model_version"], options["limit"]) == (
        None,
        "7",
        3,
    )
    assert "end" not in options
    search_args = cli.build_parser().parse_args(
        ["run_search_top", "--data-dir", "in", "--tags", '{"team": "eta"}']
    )
    assert search_args.tags == {"team": "eta"}


def test_main_runs_job_and_writes_result(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "prediction_top_routes",
            "--data-dir",
            tiny_dir,
            "--limit",
            "3",
            "--result-dir",
            f"{tmp_path}/top",
        ]
    )
    assert sorted(
        row.rank for row in spark.read.parquet(f"{tmp_path}/top").collect()
    ) == [1, 2, 3]


def test_every_sql_statement_has_matching_job():
    assert catalog.get_sql_statements().keys() <= catalog.get_jobs().keys()
