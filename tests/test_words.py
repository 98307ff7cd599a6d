"""Tests for tokenizers (against Python reference implementations) and word count jobs."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.functions.words import (
    AMBIGUOUS_CHARACTERS,
    contracted_words,
    letter_words,
    raw_tokens,
)
from tallymill.jobs import word_count, word_totals
from tallymill.operators.words import compare_tokenizers
from tallymill.sources.tables import from_values
from tests.comparison import assert_same_rows
from tests.crashes import crash_before_commit

EDGE_CASE_CHARACTERS = (
    "aAkKiI'\u2019 \t-1\u00e9\N{KELVIN SIGN}\u0130\u0131\u017f\u03a3\U0001f600"
)
lines_strategy = st.lists(
    st.text(EDGE_CASE_CHARACTERS, max_size=12), min_size=40, max_size=80
)
fast_hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def split_on_non_letters(line):
    return [word.lower() for word in re.findall("[A-Za-z]+", line)]


def delete_apostrophes_then_split(line):
    return re.findall("[a-z]+", line.lower().replace("'", ""))


def split_on_spaces(line):
    tokens = line.split(" ")
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


@pytest.mark.parametrize(
    ("tokenizer", "line", "expected"),
    [
        (contracted_words, "Don't stop, don't!", ["dont", "stop", "dont"]),
        (contracted_words, "\N{KELVIN SIGN} \u0130x", ["k", "i", "x"]),
        (letter_words, "Don't stop, don't!", ["don", "t", "stop", "don", "t"]),
        (letter_words, "\N{KELVIN SIGN} \u0130x", ["x"]),
        (raw_tokens, " a  b ", ["", "a", "", "b"]),
        (raw_tokens, "", [""]),
        (raw_tokens, "   ", []),
    ],
)
def test_tokenizer_examples(spark, tokenizer, line, expected):
    assert (
        from_values(spark, [line], "x", "string").select(tokenizer("x")).first()[0]
        == expected
    )


@fast_hypothesis_settings
@given(lines_strategy)
def test_tokenizers_match_python_reference(spark, lines):
    lines_df = from_values(spark, lines, "x", "string")
    reference_tokenizers = (
        split_on_non_letters,
        delete_apostrophes_then_split,
        split_on_spaces,
    )
    assert_same_rows(
        lines_df.select("x", letter_words("x"), contracted_words("x"), raw_tokens("x")),
        [
            (line, *(tokenize(line) for tokenize in reference_tokenizers))
            for line in lines
        ],
    )


@fast_hypothesis_settings
@given(lines_strategy)
def test_compare_tokenizers_matches_diff_of_full_counts(spark, lines):
    contracted_counts = Counter(delete_apostrophes_then_split("\n".join(lines)))
    split_counts = Counter(split_on_non_letters("\n".join(lines)))
    expected = [
        (
            word,
            contracted_counts[word],
            split_counts[word],
            contracted_counts[word] - split_counts[word],
        )
        for word in contracted_counts | split_counts
        if contracted_counts[word] != split_counts[word]
    ]
    assert_same_rows(
        compare_tokenizers(from_values(spark, lines, "line", "string")), expected
    )


def test_only_known_non_ascii_characters_lowercase_to_ascii():
    non_ascii_chars = map(chr, range(128, 0x110000))
    ambiguous_chars = {
        char for char in non_ascii_chars if re.search("[a-z]", char.lower())
    }
    assert ambiguous_chars | {"'"} == set(AMBIGUOUS_CHARACTERS)


@pytest.fixture
def text_folder(tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    descending_words = " ".join(f"{letter}x" for letter in "zyxwvutrqponmlkjihgfe")
    (input_dir / "one.txt").write_bytes(
        f"Don't stop\r\n<b>don't</b>\r{descending_words}\n".encode()
    )
    (input_dir / "two.xml").write_text("\n\nSTOP")
    (input_dir / "empty.txt").write_text("")
    return input_dir


def read_all_text(input_dir):
    return "\n".join(path.read_text() for path in input_dir.iterdir())


def read_output_lines(output_dir):
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_output_is_globally_sorted_across_part_files(spark, text_folder, tmp_path):
    output_dir = tmp_path / "output"
    word_count.run_sorted(spark, str(text_folder), str(output_dir))
    counts = Counter(delete_apostrophes_then_split(read_all_text(text_folder)))
    assert len(list(output_dir.glob("part-*"))) > 1
    assert read_output_lines(output_dir) == [
        f"{word}\t{n}" for word, n in sorted(counts.items())
    ]


def test_delimited_output(spark, text_folder, tmp_path):
    output_dir = tmp_path / "output"
    word_count.run_delimited(spark, str(text_folder), str(output_dir))
    counts = Counter(split_on_non_letters(read_all_text(text_folder)))
    assert sorted(read_output_lines(output_dir)) == sorted(
        f"{word};{n}" for word, n in counts.items()
    )


@pytest.mark.parametrize("job", [word_count.run_sorted, word_count.run_delimited])
def test_raises_if_output_directory_exists(spark, text_folder, tmp_path, job):
    with pytest.raises(FileExistsError):
        job(spark, str(text_folder), str(tmp_path))


def test_totals_count_each_file_exactly_once_after_crash(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "totals")
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("red red green")
    word_totals.run(spark, str(input_dir), table_path)
    (input_dir / "a.txt").write_text("changed after it was counted")
    (input_dir / "b.txt").write_text("red")
    (input_dir / "wordless.txt").write_text("123")
    totals = word_totals.WordTotals(spark, table_path)

    with crash_before_commit():
        word_totals.run(spark, str(input_dir), table_path)
    assert_same_rows(totals.counted_files(), [("a.txt",)])

    word_totals.run(spark, str(input_dir), table_path)
    assert_same_rows(totals.words(), [("red", 3, 2), ("green", 1, 1)])
    assert_same_rows(
        totals.counted_files(), [("a.txt",), ("b.txt",), ("wordless.txt",)]
    )
