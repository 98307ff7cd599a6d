"""Tests for the command-line interface."""

import pytest

from tallymill import cli
from tallymill.streaming.words import RunningWordCount
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def text_folder(tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    (folder / "a.txt").write_text("to be or not to be")
    return str(folder)


@pytest.mark.parametrize("command", [[], *([name] for name in cli.COMMANDS)])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tallymill" in capsys.readouterr().out


def test_option_types_are_inferred_from_defaults():
    arguments = "predict-survival a b c --n-folds 3 --no-single-file".split()
    options = cli.build_parser().parse_args(arguments)
    assert (options.output_path, options.n_folds, options.single_file) == (
        "c",
        3,
        False,
    )


def test_exit_code_reports_success_and_failure(text_folder, tmp_path, capsys):
    arguments = ["count-words-sorted", text_folder, str(tmp_path / "output")]
    assert cli.main(arguments) == 0
    assert cli.main(arguments) == 1
    assert "exists already" in capsys.readouterr().err
    assert (
        cli.main(["count-words", str(tmp_path / "missing"), str(tmp_path / "other")])
        == 1
    )


def test_runs_predefined_query_by_name(spark, small_dir, tmp_path, capsys):
    output_path = str(tmp_path / "leaders")
    assert cli.main(["query", "ratings.most_active_users", small_dir, output_path]) == 0
    assert spark.read.parquet(output_path).count() == 10
    assert cli.main(["query", "nowhere.nothing", small_dir, output_path]) == 1
    assert "no query nowhere.nothing" in capsys.readouterr().err


def test_accepts_cleaning_rules_as_json(spark, tmp_path):
    input_path = str(tmp_path / "table")
    output_path = str(tmp_path / "clean")
    spark.createDataFrame([(0, "F"), (30, "x")], "age int, sex string").write.parquet(
        input_path
    )
    rules = '{"positive": ["age"], "recodings": {"sex": ["sex", [["F", 0], ["M", 1]]]}}'
    assert cli.main(["clean-accounts", input_path, output_path, "--rules", rules]) == 0
    assert_same_rows(spark.read.parquet(output_path), [(None, 0), (30, None)])


def test_stream_runs_once_with_state_on_disk(spark, text_folder, tmp_path):
    job_dir = tmp_path / "job"
    assert (
        cli.main(["stream-word-count", text_folder, str(job_dir), "--every", "once"])
        == 0
    )
    totals_df = RunningWordCount(spark, str(job_dir)).result()
    assert_same_rows(totals_df, [("to", 2), ("be", 2), ("or", 1), ("not", 1)])
    assert list(job_dir.rglob("*.changelog"))


def test_custom_sql_can_query_all_columns(small_dir, capsys):
    table_paths = [f"{small_dir}/{name}.parquet" for name in ("ratings", "movies")]
    queries = [
        "SELECT max(unix_time) AS newest FROM ratings",
        "SELECT genres AS kinds FROM movies",
    ]
    assert cli.main(["rating-sql", *table_paths, *queries]) == 0
    stdout = capsys.readouterr().out
    assert "newest|" in stdout and "kinds|" in stdout
