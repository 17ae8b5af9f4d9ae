"""CSV reader tests: records match Python's csv module regardless of input split boundaries."""

import csv
import io
import random
from itertools import pairwise

import pytest

from fareflow.sources.csv import read_records
from fareflow.sources.records import Outline, plan_splits, split_fields
from tests.builders import EDGE_CASE_STRINGS, write_csv_file
from tests.compare import rows

BYTE_ORDER_MARK = chr(0xFEFF)
NONCHARACTER = chr(0xFFFF)


def read_records_from_splits(text: str, split_offsets: list[int]) -> list[str]:
    """Split the text at the given line offsets and return its records, excluding the header."""
    lines = text.split("\n")
    splits = [lines[a:b] for a, b in pairwise([0, *split_offsets, len(lines)]) if a < b]
    record_lines = {}
    for split, plan in zip(splits, plan_splits(map(Outline.of, splits), 0)):
        records = list(plan.whole_records(split))[plan.has_header :]
        assert not record_lines.keys() & range(
            plan.before + 1, plan.before + 1 + len(records)
        )
        record_lines |= {
            number: [record] for number, record in enumerate(records, plan.before + 1)
        }
        for number, line in plan.sorted_out(split):
            record_lines.setdefault(number, []).append(line)
    record_lines.pop(None, None)
    return [
        "\n".join(record_lines[number]) for number in range(1, len(record_lines) + 1)
    ]


def sample_split_offsets(rng: random.Random, text: str) -> list[int]:
    offsets = range(1, text.count("\n") + 1)
    return sorted(rng.sample(offsets, rng.randint(0, len(offsets))))


def test_records_are_independent_of_splits_and_match_stdlib_for_valid_csv():
    rng, valid_count = random.Random(3), 0
    for _ in range(20_000):
        text = "h\n" + "".join(rng.choices(['"', '"', ",", "a", "\n", "\r\n"], k=14))
        unsplit_records = read_records_from_splits(text, [])
        assert (
            read_records_from_splits(text, sample_split_offsets(rng, text))
            == unsplit_records
        )
        try:
            _, *expected = filter(
                None, csv.reader(io.StringIO(text, newline=""), strict=True)
            )
        except csv.Error:
            continue
        assert list(map(split_fields, unsplit_records)) == expected
        valid_count += 1
    assert valid_count > 3000


@pytest.fixture(params=[2**27, 4096, 700], ids="splits of {} bytes".format)
def read_csv(spark, request):
    """Yield a function that reads numbered records, parametrized by input split size."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield lambda path, columns, **options: rows(
        read_records(spark, str(path), columns, **options)
    )
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_selects_columns_by_name_and_preserves_values(read_csv, tmp_path, line_end):
    extra_cases = [
        "a\r\nb",
        "a\rb",
        BYTE_ORDER_MARK + "id",
        NONCHARACTER,
        'a\n\n"b"\ntext,extra,n\n',
    ]
    texts = [*EDGE_CASE_STRINGS, *extra_cases] * 30 + ["longer than a split\n" * 100]
    records = [(text, text, f"{n}") for n, text in enumerate(texts, 1)]
    write_csv_file(tmp_path / "a.csv", ["text", "extra", "n"], records, line_end)
    assert read_csv(tmp_path, ["n", "text"]) == [
        (int(n), n, text) for text, _, n in records
    ]


def test_numbers_records_across_files_in_filename_order(read_csv, tmp_path):
    row_counts = {"a b.csv": 3, "a!.csv": 2000, "a+.csv": 0, "a-.csv": 50, "b.csv": 900}
    rows_written = 0
    for name, row_count in row_counts.items():
        write_csv_file(
            tmp_path / name, ["n"], [(rows_written + n + 1,) for n in range(row_count)]
        )
        rows_written += row_count
    assert read_csv(tmp_path, ["n"]) == [
        (n, str(n)) for n in range(1, rows_written + 1)
    ]


@pytest.mark.parametrize(
    "odd, malformed",
    [
        ({10: '5" disk', 90: '5" disk'}, None),
        ({10: '5" disk'}, None),
        ({10: '"never closed'}, 10),
        ({10: '"never closed', 90: '5" disk'}, 10),
    ],
)
def test_unbalanced_quote_does_not_affect_other_records(
    read_csv, tmp_path, odd, malformed
):
    texts = {n: odd.get(n, "x" * 60) for n in range(1, 101)}
    (tmp_path / "a.csv").write_text(
        "n,text\n" + "".join(f"{n},{texts[n]}\n" for n in texts)
    )
    assert read_csv(tmp_path, ["text"], lenient=True) == [
        (n, None, f"{n},{text}") if n == malformed else (n, text, None)
        for n, text in texts.items()
    ]


@pytest.mark.parametrize(
    "files",
    [
        ["x\n1\n"],
        [""],
        ["x,y\n1,2,3\n"],
        ['x,y\n"1,2\n3,4\n'],
        ["x,y\n1,2\n", "y,x\n2,1\n"],
    ],
    ids=[
        "missing column",
        "no header",
        "extra field",
        "unclosed quote",
        "headers differ",
    ],
)
def test_raises_on_invalid_header_or_malformed_record(spark, tmp_path, files):
    for n, content in enumerate(files):
        (tmp_path / f"{n}.csv").write_text(content)
    with pytest.raises(Exception, match="lacks|is malformed|another header"):
        rows(read_records(spark, str(tmp_path), ["x", "y"]))


def test_handles_byte_order_mark_blank_lines_and_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("x,y\n1,2\n\n3\n".encode("utf-8-sig") + b"\xff,4")
    actual = rows(read_records(spark, str(tmp_path), ["x", "y"], lenient=True))
    assert actual == [
        (1, "1", "2", None),
        (2, "3", None, "3"),
        (3, chr(0xFFFD), "4", None),
    ]


def test_reads_single_file_in_parallel_without_shuffle(
    spark, tmp_path, many_partitions, capsys
):
    write_csv_file(tmp_path / "a.csv", ["n"], [(f"{n},",) for n in range(3000)])
    records_df = read_records(spark, str(tmp_path), ["n"])
    records_df.explain()
    assert (
        "Exchange" not in capsys.readouterr().out
        and records_df.rdd.getNumPartitions() > 4
    )
