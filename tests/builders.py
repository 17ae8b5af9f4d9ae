"""Builders for small test inputs. All ids, cards and names in the tests are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareflow.jobs.ingest import INPUTS
from fareflow.plans.taps import get_accepted_taps, union_by_feed
from fareflow.schemas import BUS, HALTE, REPORTS, TABLES

DAY = date(2026, 3, 2)
EDGE_CASE_STRINGS = [
    ' a,"b" ',
    "back\\",
    '\\"',
    "two\nlines",
    "#note",
    "007",
    "é🚌",
    '"',
    "\t",
    '"\0,',
]

_COLUMN_ALIASES = {
    "time": "waktu_transaksi",
    "card": "card_number_var",
    "card_type": "card_type_var",
    "fare": "fare_int",
    "before": "balance_before_int",
    "after": "balance_after_int",
    "entry": "gate_in_boo",
    "status": "status_var",
    "vehicle": "no_body_var",
    "shelter": "shelter_name_var",
    "lat": "p_latitude_flo",
    "lon": "p_longitude_flo",
}


def at(time_of_day: str, day: date = DAY) -> datetime:
    """Combine ``day`` and a time of day, such as ``08:15``, into a datetime."""
    return datetime.fromisoformat(f"{day} {time_of_day}")


def tap(line_no: int, **overrides) -> dict:
    """Build a successful paid entry tap for either feed, with an id derived from ``line_no``.

    ``overrides`` accepts column names or their short aliases.
    """
    defaults = {
        "line_no": line_no,
        "uuid": f"tap-{line_no}",
        "time": at("08:00"),
        "card": "0001",
        "card_type": "Pass",
        "fare": 3500,
        "entry": True,
        "status": "S",
        "vehicle": "AB 1",
        "shelter": "Quay",
    }
    return {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in (defaults | overrides).items()
    }


def build_arrow_table(schema: StructType, records: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null; extras are ignored."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, records: list) -> DataFrame:
    """Create a DataFrame from records."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(schema, records), schema)


def accepted(spark: SparkSession, bus: list = (), halte: list = ()) -> DataFrame:
    """Return the accepted taps from the given staging records."""
    records_by_feed = {BUS: bus, HALTE: halte}
    feed_dfs = {
        feed: frame(spark, feed.table_schema, records)
        for feed, records in records_by_feed.items()
    }
    return get_accepted_taps(union_by_feed(feed_dfs))


def write_parquet(path: Path, schema: StructType, records: list) -> None:
    """Write records to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(schema, records), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write the given tables to ``data_dir``; all other input tables are written empty."""
    for name in TABLES.keys() - {report.name for report in REPORTS}:
        write_parquet(data_dir / f"{name}.parquet", TABLES[name], tables.get(name, []))
    return str(data_dir)


def write_csv_file(
    path: Path, columns: list[str], records: list, line_terminator: str = "\n"
) -> None:
    """Write records to a single CSV file using Python's ``csv`` module."""
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [
        list(map(row.get, columns)) if isinstance(row, dict) else row for row in records
    ]
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows([columns, *rows])


def read_csv_output(output_dir: Path) -> list[list[str]]:
    """Return the header followed by all records of a CSV output, reading files in name order."""
    records = []
    for path in sorted(output_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        records += body if records else [header, *body]
    return records


def write_inputs(input_dir: Path, inputs: dict[str, list]) -> str:
    """Write input CSV files with the columns reversed, to verify that they are matched by name."""
    for name, records in inputs.items():
        columns = INPUTS[name].names
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in records
        ]
        write_csv_file(input_dir / f"{name}.csv", columns[::-1], row_dicts)
    return str(input_dir)
