"""Schemas for the tap feeds, the lookup tables and the three daily reports.

Column names match the warehouse and are Indonesian: transaksi = tap, halte = shelter,
waktu = time, tanggal = date, tarif = fare, realisasi = the route a bus ran, armada = fleet,
no body = vehicle number, jumlah pelanggan = number of customers.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every column as a string, as in the raw files."""
    return layout(**dict.fromkeys(schema.names, TEXT))


@dataclass(frozen=True)
class Feed:
    """A tap feed. The two feeds differ only in their site and card reader columns."""

    name: str
    site_column: str
    reader_column: str

    @property
    def table(self) -> str:
        """Name of the table of typed, uncleaned taps."""
        return f"transaksi_{self.name}"

    @property
    def delivery(self) -> str:
        """Name of the table of newly delivered, untyped taps."""
        return f"{self.name}_delivery"

    @property
    def fields(self) -> StructType:
        """The sixteen fields of a tap, in file order."""
        return layout(
            uuid=TEXT,
            waktu_transaksi=TIMESTAMP,
            **{self.site_column: TEXT, self.reader_column: TEXT},
            card_number_var=TEXT,
            card_type_var=TEXT,
            balance_before_int=LONG,
            fare_int=LONG,
            balance_after_int=LONG,
            transcode_txt=TEXT,
            gate_in_boo=BOOLEAN,
            p_latitude_flo=DOUBLE,
            p_longitude_flo=DOUBLE,
            status_var=TEXT,
            free_service_boo=BOOLEAN,
            insert_on_dtm=TIMESTAMP,
        )

    @property
    def table_schema(self) -> StructType:
        """Schema of ``line_no``, which defines row order in the feed, and the typed fields."""
        return concat_schemas(layout(line_no=LONG), self.fields)

    @property
    def delivery_schema(self) -> StructType:
        """Schema of ``line_no`` and the raw string fields."""
        return concat_schemas(layout(line_no=LONG), to_string_schema(self.fields))

    @property
    def clean_schema(self) -> StructType:
        """Schema of cleaned taps, which adds the original vehicle number (if any) and the date."""
        original_columns = (
            {"no_body_var_original": TEXT}
            if self.reader_column == "no_body_var"
            else {}
        )
        return concat_schemas(
            self.table_schema, layout(**original_columns, tanggal=DATE)
        )


BUS = Feed("bus", "armada_id_var", "no_body_var")
HALTE = Feed("halte", "shelter_name_var", "terminal_name_var")
FEEDS = (BUS, HALTE)

# Maximum lengths of the warehouse's text columns, in characters, and its 32-bit integer columns.
TEXT_LIMITS = {
    "uuid": 255,
    "armada_id_var": 50,
    "no_body_var": 50,
    "shelter_name_var": 255,
    "terminal_name_var": 255,
    "card_number_var": 100,
    "card_type_var": 50,
    "transcode_txt": 50,
    "status_var": 10,
    "card_type": 50,
    "route_code": 50,
    "route_name": 255,
}
INT32_COLUMNS = (
    "balance_before_int",
    "fare_int",
    "balance_after_int",
    "tarif",
    "jumlah_pelanggan",
)

# Column that holds the raw text of a CSV record with the wrong number of fields.
MALFORMED_COLUMN = "malformed_record"

MEASURES = ("jumlah_pelanggan", "total_amount")


@dataclass(frozen=True)
class Report:
    """A daily report of customer count and revenue by date, grouping columns and gate direction."""

    name: str
    groups: StructType

    @property
    def table(self) -> str:
        """Name of the published report table."""
        return f"output_{self.name}"

    @property
    def keys(self) -> list[str]:
        """Key columns that uniquely identify a row, in sort order."""
        return ["tanggal", *self.groups.names, "gate_in_boo"]

    @property
    def schema(self) -> StructType:
        """Schema of the computed keys and measures."""
        trailing_fields = layout(gate_in_boo=BOOLEAN, **dict.fromkeys(MEASURES, LONG))
        return concat_schemas(layout(tanggal=DATE), self.groups, trailing_fields)

    @property
    def narrow_schema(self) -> StructType:
        """Schema of the keys and measures, narrowed to the published table's types."""
        types = {
            f.name: INT if f.name in INT32_COLUMNS else f.dataType for f in self.schema
        }
        return layout(**types)

    @property
    def table_schema(self) -> StructType:
        """Schema of the published table, including its two audit columns."""
        return concat_schemas(
            layout(id=LONG), self.narrow_schema, layout(created_at=TIMESTAMP)
        )


BY_CARD_TYPE = Report("by_card_type", layout(card_type=TEXT))
BY_ROUTE = Report("by_route", layout(route_code=TEXT, route_name=TEXT))
BY_FARE = Report("by_tarif", layout(tarif=LONG))
REPORTS = (BY_CARD_TYPE, BY_ROUTE, BY_FARE)

ASSIGNMENTS = "realisasi_bus"
ROUTES = "routes"
CORRIDORS = "shelter_corridor"
REPORT_LOG = "route_report_log"
BUS_LINES = "bus_csv_lines"

LOOKUPS = {
    ASSIGNMENTS: layout(tanggal_realisasi=TEXT, bus_body_no=TEXT, rute_realisasi=TEXT),
    ROUTES: layout(route_code=TEXT, route_name=TEXT),
    CORRIDORS: layout(shelter_name_var=TEXT, corridor_code=LONG, corridor_name=TEXT),
}

TABLES = {
    **{feed.table: feed.table_schema for feed in FEEDS},
    **{feed.delivery: feed.delivery_schema for feed in FEEDS},
    **LOOKUPS,
    **{report.name: report.schema for report in REPORTS},
    REPORT_LOG: BY_ROUTE.table_schema,
    BUS_LINES: layout(line_no=LONG, raw_line=TEXT),
}
