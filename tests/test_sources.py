"""Tests for reading and writing CSV files and date-partitioned, append and upsert tables."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from fareflow.schemas import (
    BUS,
    BY_CARD_TYPE,
    DATE,
    LONG,
    TEXT,
    layout,
)
from fareflow.sources.batches import AppendTable, UpsertTable
from fareflow.sources.csv import read_report_csv, write_report_csv
from fareflow.sources.dated import DatePartitionedTable
from fareflow.sources.tables import TableFolder
from tests.builders import DAY, EDGE_CASE_STRINGS, at, frame, read_csv_output, tap
from tests.compare import rows

KEY_VALUE_SCHEMA = layout(key=TEXT, value=LONG)
DATE_VALUE_SCHEMA = layout(tanggal=DATE, value=LONG)


def with_injected_failure(df):
    """Return a copy of the DataFrame that raises an error when evaluated."""
    return df.repartition(2).withColumn("value", raise_error("lost").cast("long"))


def test_report_csv_is_sorted_and_round_trips_edge_case_strings(
    spark, tmp_path, many_partitions
):
    names = [*EDGE_CASE_STRINGS, "", "NA", "a\r\nb", "c\r"]
    records = [
        (DAY, name, is_entry, 1, -5) for name in names for is_entry in (True, False)
    ]
    for _ in range(2):
        write_report_csv(
            BY_CARD_TYPE, frame(spark, BY_CARD_TYPE.schema, records), str(tmp_path)
        )
    result_df = read_report_csv(spark, BY_CARD_TYPE, str(tmp_path))
    assert rows(result_df) == [
        (*record, row_no) for row_no, record in enumerate(sorted(records), 1)
    ]
    header, *body = read_csv_output(tmp_path / "output_by_card_type.csv")
    assert header == BY_CARD_TYPE.schema.names
    assert [line[1] for line in body] == [record[1] for record in sorted(records)]


def test_fetch_prunes_partitions_outside_date_range(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "dated"), DATE_VALUE_SCHEMA)
    records = [(None, 9), *[(DAY + timedelta(n), n) for n in range(4)]]
    for data in ([(date(2000, 1, 1), 1), (DAY, 1)], records):
        table.replace(frame(spark, DATE_VALUE_SCHEMA, data))
    assert rows(table.read()) == records
    for path in (tmp_path / "dated" / f"tanggal={DAY}").glob("*.parquet"):
        path.write_text("deliberately corrupted for the test")
    assert rows(table.fetch(DAY + timedelta(1), DAY + timedelta(2))) == records[2:4]


def test_replace_dates_clears_stale_partitions_and_preserves_others(spark, tmp_path):
    days = [DAY + timedelta(n) for n in range(4)]
    table = DatePartitionedTable(spark, str(tmp_path), DATE_VALUE_SCHEMA)
    table.replace(
        frame(spark, DATE_VALUE_SCHEMA, [(None, 1), *[(day, 1) for day in days[:3]]])
    )
    original_files = set(tmp_path.glob(f"tanggal={days[0]}/*"))
    table.replace_dates(
        frame(spark, DATE_VALUE_SCHEMA, [(days[0], 2), (days[1], 2), (days[3], 2)]),
        days[1:],
    )
    assert rows(table.read()) == [(None, 1), (days[0], 1), (days[1], 2), (days[3], 2)]
    assert set(tmp_path.glob(f"tanggal={days[0]}/*")) == original_files


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    batch_df = frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    table.append(batch_df, 0)
    (tmp_path / "batch=0" / "_SUCCESS").unlink()
    assert (rows(table.read()), table.next_batch()) == ([], 0)
    for batch_id in (0, 0, 1):
        table.append(batch_df, batch_id)
    assert rows(table.read()) == [("a", 1, 0), ("a", 1, 1)]


def test_compaction_preserves_upserts_deletes_and_running_totals(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2
    )
    agg_exprs = [F.sum("value").alias("value")]
    table.upsert(
        frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("c", 1), (None, 1)]), 0
    )
    table.upsert(
        frame(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 0)]),
        1,
        withdraw=col("value") == 0,
    )
    for _ in range(2):
        table.accumulate(
            frame(spark, KEY_VALUE_SCHEMA, [("b", 5), (None, 5)]), 2, agg_exprs
        )
    assert (tmp_path / "snapshots" / "batch=1").exists()
    assert rows(table.read()) == [(None, 6), ("a", 2), ("b", 5), ("c", 1)]
    assert rows(table.read(before=2)) == [(None, 1), ("a", 2), ("c", 1)]


def test_accumulate_reads_only_affected_dates_from_snapshot(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), DATE_VALUE_SCHEMA, ["tanggal"], compact_after=2
    )
    for batch_id, day in enumerate([DAY, DAY, DAY + timedelta(1)]):
        for path in tmp_path.glob("snapshots/*/*.parquet"):
            # Deliberately corrupt the first Parquet page, leaving the footer readable.
            path.write_bytes(b"PAR1" + b"\xff" * 20 + path.read_bytes()[24:])
            path.with_name(f".{path.name}.crc").unlink()
        table.accumulate(
            frame(spark, DATE_VALUE_SCHEMA, [(day, 1)]),
            batch_id,
            [F.sum("value").alias("value")],
        )
    assert rows(table.read().filter(col("tanggal") > DAY)) == [(DAY + timedelta(1), 1)]
    with pytest.raises(Exception, match="FAILED_READ"):
        rows(table.read())


def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    initial_df = frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    table.upsert(initial_df, 0)
    with pytest.raises(Exception, match="lost"):
        table.upsert(with_injected_failure(initial_df), 1)
    assert (rows(table.read()), table.next_batch()) == ([("a", 1)], 1)


def test_read_raises_on_missing_parquet_columns(spark, tmp_path):
    incomplete_df = frame(spark, BUS.table_schema, [tap(1)]).drop(
        "line_no", "status_var"
    )
    incomplete_df.write.parquet(str(tmp_path / f"{BUS.table}.parquet"))
    with pytest.raises(ValueError, match="lacks line_no, status_var"):
        TableFolder(spark, str(tmp_path)).read(BUS.table)
