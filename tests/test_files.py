"""Tests for reading and writing text and CSV files on disk, and the jobs that ingest them."""

from decimal import Decimal
from math import inf, nan

import pytest

from tallymill.jobs import (
    account_cleanup,
    import_csv,
    inspection,
    latest_ratings,
    loading,
    price_report,
)
from tallymill.schemas import PASSENGERS, RATINGS
from tallymill.sources.csv import (
    read_csv,
    read_csv_by_header,
    read_written_csv,
    write_csv,
)
from tallymill.sources.folders import Folder
from tallymill.sources.tables import from_values, register_views, write_table
from tallymill.sources.text import read_lines, read_numbered_lines, write_delimited
from tallymill.workspace import get_workspace_root
from tests.comparison import assert_same_rows
from tests.crashes import crash_before_commit

RATINGS_HEADER = ",".join(RATINGS.headers)


def create_folder_with_files(parent, **files):
    folder = parent / "-".join(files)
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def test_in_memory_values_can_be_queried_as_view(spark):
    register_views(numbers=from_values(spark, range(1, 6), "n", "int"))
    assert spark.sql("SELECT sum(n) FROM numbers").first()[0] == 15


def test_read_lines_preserves_special_characters_in_file_names(spark, tmp_path):
    names = ["plain.txt", "with space.txt", "a+b 100%.txt"]
    for name in names:
        (tmp_path / name).write_text(name)
    assert_same_rows(read_lines(spark, str(tmp_path)), [(name, name) for name in names])


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    folder = create_folder_with_files(tmp_path, a=range(1, 301), b=range(1, 8))
    expected = [("a.csv", n, str(n)) for n in range(1, 301)]
    assert_same_rows(
        read_numbered_lines(spark, folder),
        expected + [("b.csv", n, str(n)) for n in range(1, 8)],
    )
    assert_same_rows(
        read_numbered_lines(spark, folder, across_files=True),
        expected + [("b.csv", 300 + n, str(n)) for n in range(1, 8)],
    )


def test_write_delimited_writes_null_as_empty_field(spark, tmp_path):
    df = spark.createDataFrame([("a", None, 1)], "x string, y string, z int")
    write_delimited(df, str(tmp_path / "out"), ";")
    assert read_lines(spark, str(tmp_path / "out")).first().line == "a;;1"


def test_read_csv_infers_schema_and_unescapes_doubled_quotes(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, people=["id;name;age", '1;"Lin; ""Bo""\\";', "2;Tam;0.5"]
    )
    df = read_csv(spark, folder, sep=";")
    assert df.dtypes == [("id", "int"), ("name", "string"), ("age", "double")]
    assert_same_rows(df, [(1, 'Lin; "Bo"\\', None), (2, "Tam", 0.5)])


def test_columns_are_matched_by_header_and_cast_to_schema(spark, tmp_path):
    lines = [
        "rating,note,timestamp,movieId,userId",
        "4,x,1,2,5000000000",
        "good,x,,2,3",
    ]
    df = read_csv_by_header(
        spark, create_folder_with_files(tmp_path, ratings=lines), RATINGS
    )
    assert_same_rows(df, [(5_000_000_000, 2, 4.0, 1), (3, 2, None, None)])


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, a=["userId,movieId", "1,2"], b=["movieId,userId", "2,1"]
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_by_header(spark, folder, RATINGS.only("user_id", "movie_id")).collect()


@pytest.mark.parametrize(("header", "single_file"), [(True, True), (False, False)])
def test_csv_round_trips_and_overwrites_previous_output(
    spark, tmp_path, header, single_file
):
    strings = ["#x", "a\r\nb", "\r", " padded ", '"', '";"', "end\\"]
    strings += ["007", "null", "\x00\u00e9", None]
    numbers = [nan, inf, -inf, 1e-300, 0.1, None] * 2
    df = spark.createDataFrame(
        list(zip(strings, numbers)), "text string, number double"
    )
    path = tmp_path / "out"
    for _ in range(2):
        write_csv(df, str(path), header, ";", single_file)
    visible_files = [
        file.name for file in path.iterdir() if not file.name.startswith(".")
    ]
    assert all(name.endswith(".csv") for name in visible_files)
    assert (len(visible_files) == 1) == single_file
    assert_same_rows(read_written_csv(spark, str(path), df.schema, header, ";"), df)


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    folder = create_folder_with_files(tmp_path, precious=["1"])
    with pytest.raises(FileExistsError, match="precious.csv"):
        write_csv(spark.range(1), folder)
    with pytest.raises(FileExistsError, match="precious"):
        write_table(spark.range(1), str(tmp_path), replace=True)
    assert_same_rows(read_lines(spark, folder), [("precious.csv", "1")])


def test_rating_files_are_split_into_table_and_quarantine(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, jan=[RATINGS_HEADER, "1,2,3.5,4", "", "1,2,9,4"]
    )
    result = loading.load_ratings(spark, folder, str(tmp_path / "load"))
    assert_same_rows(result.table.drop("line"), [("jan.csv", 1, 2, 3.5, 4)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "load" / "outcome=quarantined")).select(
            "line", "status"
        ),
        [(RATINGS_HEADER, "header"), ("", "bad_shape"), ("1,2,9,4", "bad_value")],
    )


def test_malformed_passenger_lines_are_quarantined_with_a_reason(spark, tmp_path):
    # The passenger records, including the malformed ones, are synthetic.
    lines = {
        ",".join(PASSENGERS.headers): "header",
        '2,0,3,"Unclosed,male,1,1,1,t,1,c,S': "bad_shape",
        '3,0,3,"Voru, Tam",male,old,1,1,t,1,c,S': "bad_value",
    }
    folder = create_folder_with_files(
        tmp_path, ship=[*lines, '1,,3,"Lin, ""Bo""",female,,0,0,007,7.5,,S']
    )
    result = loading.load_passengers(spark, folder, str(tmp_path / "load"))
    assert_same_rows(
        result.table.select(*PASSENGERS.names),
        [(1, None, 3, 'Lin, "Bo"', "female", None, 0, 0, "007", 7.5, None, "S")],
    )
    assert_same_rows(
        result.quarantine, [("ship.csv", *entry) for entry in lines.items()]
    )


def test_types_are_inferred_per_text_file(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, whole=["rating", "4"], half=["rating", "4", "3.5", ""]
    )
    assert_same_rows(
        inspection.infer_types(spark, folder, str(tmp_path / "report")),
        [
            ("whole.csv", 1, "rating", "int", 1, 0),
            ("half.csv", 1, "rating", "double", 2, 1),
        ],
    )


def test_text_files_are_profiled(spark, tmp_path):
    folder = create_folder_with_files(
        tmp_path, poem=["To be,", "", "or not to be"], digits=["42"]
    )
    assert_same_rows(
        inspection.profile_text(spark, folder, str(tmp_path / "report")),
        [
            ("poem.csv", "To be,", 3, 1, 6, 4, "be"),
            ("digits.csv", "42", 1, 1, 0, 0, None),
        ],
    )


def test_price_report_counts_skipped_lines(spark, tmp_path):
    lines = [
        "transId, productid, price",
        "t1, Milk, 1$",
        "t2,Milk,2.01",
        "t3, Milk, free",
        "",
    ]
    report = price_report.run(
        spark, create_folder_with_files(tmp_path, till=lines), str(tmp_path / "report")
    )
    assert report.n_skipped_lines == 3
    assert_same_rows(report.products, [("Milk", 2, Decimal("3.01"), 1.505, 1.505)])


def test_ratings_merge_is_atomic_and_idempotent(spark, tmp_path):
    table_dir = str(tmp_path / "latest")
    initial_dir = create_folder_with_files(
        tmp_path, first=[RATINGS_HEADER, "1,1,2.0,10", "1,2,2.0,10", "1,3,2.0,"]
    )
    updates_dir = create_folder_with_files(
        tmp_path, news=["1,1,5.0,9", "1,2,3.0,10", "1,3,1.0,0", "2,1,4.0,1"]
    )
    latest_ratings.start(spark, initial_dir, table_dir)
    initial_rows = latest_ratings.open_table(spark, table_dir).read().collect()

    with crash_before_commit():
        latest_ratings.merge_files(spark, updates_dir, table_dir)
    assert_same_rows(latest_ratings.open_table(spark, table_dir).read(), initial_rows)

    for _ in range(2):
        merged_df = latest_ratings.merge_files(spark, updates_dir, table_dir)
        assert_same_rows(
            merged_df,
            [(1, 1, 2.0, 10), (1, 2, 3.0, 10), (1, 3, 1.0, 0), (2, 1, 4.0, 1)],
        )


def test_account_cleanup_overwrites_previous_output(
    spark, small_dir, empty_dir, tmp_path
):
    output = str(tmp_path / "clean")
    assert (
        account_cleanup.run(
            spark, f"{small_dir}/account_holders.parquet", output
        ).count()
        > 0
    )
    assert (
        account_cleanup.run(
            spark, f"{empty_dir}/account_holders.parquet", output
        ).count()
        == 0
    )


def test_read_lines_includes_subfolders_like_streaming_source(spark, tmp_path):
    (tmp_path / "top.txt").write_text("above")
    create_folder_with_files(tmp_path, nested=["below"])
    lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(lines_df, [("top.txt", "above"), ("nested.csv", "below")])


def test_multi_split_file_is_profiled_without_workspace_copy(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    workspace = Folder(spark, get_workspace_root(spark))
    initial_size = workspace.size()
    folder = create_folder_with_files(tmp_path, falling=range(300, 0, -1))
    [report] = inspection.profile_text(
        spark, folder, str(tmp_path / "report")
    ).collect()
    assert (report.first_line, report.n_lines, workspace.size()) == (
        "300",
        300,
        initial_size,
    )


@pytest.mark.parametrize("record", ["1,2", "1,2,3.0,4,5", '1,2,"3\n",4'])
def test_record_with_wrong_field_count_raises(spark, tmp_path, record):
    folder = create_folder_with_files(tmp_path, ratings=[RATINGS_HEADER, record])
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv_by_header(spark, folder, RATINGS.only("user_id")).collect()


def test_import_csv_infers_common_schema_across_files(spark, tmp_path):
    header = "a.b|large|real|code|note|none"
    folder = create_folder_with_files(
        tmp_path,
        one=[header, '1|1|1|7|" two\nlines ""é""\\"|', '|||||""'],
        two=[f"{header}\r", "-02|2147483648|-Infinity|+7|x|\r", "3|3|2.5e1|7|x|\r"],
    )
    assert_same_rows(
        import_csv.run(spark, folder, str(tmp_path / "table"), sep="|"),
        [
            (1, "a.b", "int", 3, 1, -2.0, 3.0, None),
            (2, "large", "bigint", 3, 1, 1.0, 2147483648.0, None),
            (3, "real", "double", 3, 1, 1.0, 25.0, None),
            (4, "code", "string", 3, 1, None, None, 4),
            (5, "note", "string", 3, 1, None, None, 18),
            (6, "none", "string", 0, 4, None, None, None),
        ],
    )
