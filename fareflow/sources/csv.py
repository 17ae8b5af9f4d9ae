"""Read and write the warehouse's CSV dialect: a header row, doubled quotes and no trimming.

Spark's built-in reader cannot split files with multiline fields, normalizes embedded line breaks,
and lets a stray quote consume subsequent records. Files are therefore read as lines, in parallel at
any size and without a shuffle, and the ``records`` module assembles the lines into records.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fareflow.schemas import LONG, MALFORMED_COLUMN, TEXT, Report, concat_schemas, layout
from fareflow.session import set_default_config
from fareflow.sources.records import SplitParseState, SplitPlan, Outline, plan_splits, split_fields

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An input split read by one task: file URI, start offset and length in bytes.
Split = tuple[str, int, int]

_SPLIT_SCHEMA = layout(file_path=TEXT, file_block_start=LONG, file_block_length=LONG)
_SPLIT_SUMMARY_SCHEMA = layout(lines=LONG, first_line=TEXT, outside=ArrayType(LONG), inside=ArrayType(LONG))
_FRAGMENT_SCHEMA = layout(line_no=LONG, start=LONG, text=TEXT)
_BATCH_ROWS = 4096


def with_malformed_column(schema: StructType) -> StructType:
    """Append a column for the raw text of malformed records to ``schema``."""
    return concat_schemas(schema, layout(**{MALFORMED_COLUMN: TEXT}))


def read_records(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    *,
    lenient: bool = False,
    place: str = "line_no",
) -> DataFrame:
    """Read ``columns`` as raw strings from CSV files or a directory.

    The column named by ``place`` numbers records from 1, across files in name order. A record with
    the wrong number of fields or an unclosed quote raises an error or, if ``lenient``, is returned
    with its raw text in ``malformed_record``. All files must have the same header.
    """
    lines_df = _scan_lines(spark, path)
    header, plans = _plan_read(_summarize_splits(lines_df))
    if missing := [name for name in columns if name not in header]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing)}")
    parser = _Parser(len(header), [header.index(name) for name in columns], lenient)
    output_columns = [*columns, MALFORMED_COLUMN] if lenient else columns
    schema = layout(**{place: LONG}, **dict.fromkeys(output_columns, TEXT))

    def parse_complete_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, plan, split_lines in _attach_split_plans(batches, plans):
            records = islice(plan.whole_records(split_lines), plan.has_header, None)
            yield from parser.rows(enumerate(records, plan.before + 1))

    def parse_cross_split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from parser.rows(zip(*batch.to_pydict().values()))

    parsed_df = _map_arrow_batches(lines_df, parse_complete_records, schema)
    if fragment_plans := {split: plan for split, plan in plans.items() if plan.has_fragments}:
        return parsed_df.union(_map_arrow_batches(_assemble_cross_split_records(lines_df, fragment_plans), parse_cross_split_records, schema))
    return parsed_df


@dataclass(frozen=True)
class _Parser:
    width: int
    places: list[int]
    lenient: bool

    def rows(self, records: Iterable[tuple[int, str]]) -> Iterator[tuple]:
        """Yield each record's number, its selected fields and, if malformed, its raw text."""
        select_fields = itemgetter(-2, *self.places, *[-1] * self.lenient)
        for record_no, record in records:
            fields = split_fields(record)
            if len(fields) == self.width:
                fields += record_no, None
            elif self.lenient:
                fields += *[None] * self.width, record_no, record.removesuffix("\r")
            else:
                raise ValueError(f"Record {record_no} is malformed: it needs {self.width} fields")
            yield select_fields(fields)


def _scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    # Unless this is set, Spark sizes splits by the cores currently available. Every pass must see
    # the same splits, even if executors are added or removed in between.
    set_default_config(spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    split_columns = [f"_metadata.{name}" for name in _SPLIT_SCHEMA.names]
    return spark.read.text(path, lineSep="\n").select(*split_columns, F.make_valid_utf8("value"))


def _group_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Split, Iterator[str]]]:
    def iter_split_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            *split_columns, lines = batch.columns
            is_boundary = pc.or_(*(pc.not_equal(column[1:], column[:-1]) for column in split_columns[:2]))
            boundaries = [index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()]
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(column[start].as_py() for column in split_columns), lines[start:end]

    for split, chunks in groupby(iter_split_chunks(), itemgetter(0)):
        yield split, chain.from_iterable(lines.to_pylist() for _, lines in chunks)


def _attach_split_plans(
    batches: Iterator[pa.RecordBatch], plans: Mapping[Split, SplitPlan]
) -> Iterator[tuple[Split, SplitPlan, Iterator[str]]]:
    for split, lines in _group_by_split(batches):
        if split not in plans:
            raise RuntimeError(f"{split[0]} or the size of splits changed while it was being read")
        yield split, plans[split], lines


def _summarize_splits(lines_df: DataFrame) -> dict[Split, Outline]:
    """Collect one small summary row per split; the driver already lists them to plan the scan."""

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for split, split_lines in _group_by_split(batches):
            yield *split, *astuple(Outline.of(split_lines))

    summary_rows = _map_arrow_batches(lines_df, summarize_partition, concat_schemas(_SPLIT_SCHEMA, _SPLIT_SUMMARY_SCHEMA)).collect()
    return {
        row[:3]: Outline(row.lines, row.first_line, SplitParseState(*row.outside), SplitParseState(*row.inside))
        for row in summary_rows
    }


def _plan_read(summaries: Mapping[Split, Outline]) -> tuple[list[str], dict[Split, SplitPlan]]:
    """Return the files' common header and the read plan for each split."""
    headers, plans, total_records = set(), {}, 0
    sorted_splits = sorted(summaries, key=lambda split: (unquote(split[0]), split[1]))
    for file, splits in groupby(sorted_splits, itemgetter(0)):
        splits = list(splits)
        for split, plan in zip(splits, plan_splits(map(summaries.get, splits), total_records)):
            plans[split], total_records = plan, total_records + plan.count
            if plan.has_header:
                headers.add(tuple(split_fields(summaries[split].first_line)))
        if len(headers) > 1:
            raise ValueError(f"{file} has another header than the files before it")
    return list(next(iter(headers), ())), plans


def _assemble_cross_split_records(lines_df: DataFrame, plans: Mapping[Split, SplitPlan]) -> DataFrame:
    """Return the number and text of records spanning splits, at most one per split in ``plans``."""

    def extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for split, plan, split_lines in _attach_split_plans(batches, plans):
            for record_no, group in groupby(plan.sorted_out(split_lines), itemgetter(0)):
                if record_no is not None:
                    yield record_no, split[1], "\n".join(line for _, line in group)

    file_filter = F.col("file_path").isin([file for file, *_ in plans])
    split_key = F.concat_ws(" ", "file_path", "file_block_start")
    split_filter = split_key.isin([f"{file} {start}" for file, start, _ in plans])
    fragments_df = _map_arrow_batches(lines_df.where(file_filter & split_filter), extract_fragments, _FRAGMENT_SCHEMA)
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "text")))["text"]
    return fragments_df.groupBy("line_no").agg(F.array_join(sorted_fragments, "\n").alias("record"))


def _map_arrow_batches(df: DataFrame, func, schema: StructType) -> DataFrame:
    """Build a DataFrame from the tuples ``func`` yields for each partition's Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(batches)
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a directory of CSV files. Sort order is preserved across files in name order."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_report_csv(report: Report, df: DataFrame, csv_dir: str) -> None:
    """Overwrite a report's CSV export, sorted by key and without audit columns."""
    sorted_df = df.select(*report.schema.names).orderBy(*report.keys)
    write_csv(sorted_df, _report_path(report, csv_dir), mode="overwrite")


def read_report_csv(spark: SparkSession, report: Report, csv_dir: str) -> DataFrame:
    """Read a report's CSV export, adding each row's ``position`` in the output.

    Reports contain no nulls, so an empty field is an empty string and the card type NA is kept.
    """
    records_df = read_records(spark, _report_path(report, csv_dir), report.schema.names)
    typed_columns = [F.col(field.name).cast(field.dataType) for field in report.schema]
    return records_df.select(*typed_columns, F.col("line_no").alias("position"))


def _report_path(report: Report, csv_dir: str) -> str:
    return f"{csv_dir}/{report.table}.csv"
