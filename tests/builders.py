"""Builders for small test tables. All names, addresses and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.frames import create_local_df
from lakeloom.model.insurance import CALL, CORE, CSV_ENTITIES, TERMINATION
from lakeloom.sources.extracts import GRANTS_SCHEMA
from lakeloom.sources.landing import LINES_SCHEMA


def day(day_of_year):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(day_of_year - 1)


def hour(offset_hours):
    """Return the timestamp `offset_hours` hours after the start of 2024."""
    return datetime(2024, 1, 1) + timedelta(hours=offset_hours)


def entity_table(spark, entity, columns, rows):
    """Build a DataFrame with the entity's full schema. Fields not in the space-separated `columns` are null."""
    return create_local_df(
        spark,
        _pad_missing_columns(entity, columns, rows),
        f"{entity.schema}, load_dt date",
    )


def _pad_missing_columns(entity, columns, rows):
    records = [
        {"load_dt": day(1)} | dict(zip(columns.split(), row, strict=True))
        for row in rows
    ]
    return [[row.get(column) for column in entity.types] for row in records]


def landed_lines(spark, files):
    """Build landing lines from `{(source, file name): [header, line, ...]}`. The load date advances one day per file."""
    return create_local_df(spark, _build_line_rows(files), LINES_SCHEMA)


def _build_line_rows(files):
    line_ids = count(1)
    return [
        (next(line_ids), source, file_name, line_no, header, line, day(file_no))
        for file_no, ((source, file_name), (header, *body)) in enumerate(
            files.items(), start=1
        )
        for line_no, line in enumerate(body, start=2)
    ]


def write_extracts(output_dir, tables, files=None, grants=()):
    """Write Parquet extracts from `{entity: (columns, rows)}` (see `entity_table`) and `files` (see `landed_lines`)."""
    for entity in CORE.entities:
        rows = _pad_missing_columns(entity, *tables.get(entity, ("", [])))
        _write_parquet(output_dir, entity.name, rows, f"{entity.schema}, load_dt date")
    _write_parquet(
        output_dir, "landing_lines", _build_line_rows(files or {}), LINES_SCHEMA
    )
    _write_parquet(output_dir, "table_grants", grants, GRANTS_SCHEMA)
    return str(output_dir)


def write_files(output_dir, files):
    """Write `{relative path: text}` under `output_dir` and return the directory path."""
    for relative_path, text in files.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(text.encode())
    return str(output_dir)


EDGE_CASE_TEXTS = (
    "",
    " ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "Grün😀",
    "007",
    "NULL",
    "x" * 300,
)
TEXTS_BY_SUFFIX = {
    "_ind": ("Y", "N", " y ", "n"),
    "_bk": ("001", "002", "003", "01", "004", "005"),
    "email_address": (
        "a@x.example",
        " A@X.example",
        "b@x.example",
        "none@unknown.example",
        "a@b@c",
    ),
    "phone_number": ("555-0100-1", "(555) 01001", "0000000", "12"),
    "contact_id": ("c1", " C1", "c2", "c3", "c4", "c5"),
    "payment_status_cd": ("PAID", "paid ", "VOID"),
    "channel_cd": ("VOICE", " chat", "FAX"),
    "party_type_cd": ("PERSON", "organization"),
    "type_cd": ("BILLING", "CLAIMS_01", "documents"),
}
CALL_CENTER_HEADERS = {
    "cc_agents": "TID,Agent Name,Team #",
    "cc_call_types": "CTID,Type Name,Priorität",
    "cc_agent_events": "RKey,Event-Time,_Event  Code_",
    "cc_routes": "RecoveryKey,CallTypeID,Routed At,Queue Time (s),Overflow?",
    "cc_calls": "RCalKey,AgntSkllTrgtID,CTID,ID,Talk Time,Talk-Time,Gebühr ($),Area Code",
}


class EdgeCaseExtracts:
    """Generates extracts with many nulls, duplicates, ties and orphans, skewed so key 1 has a third of the rows."""

    ROWS = 90

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.line_ids = count(1)

    def write(self, output_dir):
        tables = {entity: self._rows(entity) for entity in CORE.entities}
        # Generate one termination per call so the graph load passes validation.
        call_keys = sorted({row[0] for row in tables[CALL]} - {None})
        tables[TERMINATION] = [
            [key % 7, key, *tables[TERMINATION][i][2:]]
            for i, key in enumerate(call_keys)
        ]
        for entity, rows in tables.items():
            _write_parquet(
                output_dir, entity.name, rows, f"{entity.schema}, load_dt date"
            )
        _write_parquet(output_dir, "landing_lines", self._lines(), LINES_SCHEMA)
        _write_parquet(output_dir, "table_grants", self._grants(), GRANTS_SCHEMA)
        return str(output_dir)

    def _rows(self, entity):
        rows = [
            [*map(self._value, entity.fields), self._load_day()]
            for _ in range(self.ROWS)
        ]
        return rows + rows[:5] + [[*row[:-1], self._load_day()] for row in rows[3:9]]

    def _load_day(self):
        return day(self.random.choice((10, 40, 274, 275, 366, 380)))

    def _value(self, field):
        choice = self.random.choice
        if self.random.random() < 0.1:
            return None
        match field.data_type:
            case "bigint":
                return choice(
                    (1, self.random.randrange(-1, 30), choice((2**40, *range(2, 40))))
                )
            case "int":
                return choice((-5, 0, 10, 20, 45, 2**31 - 1))
            case "decimal(18,2)":
                return Decimal(
                    choice(("-3.50", "0.00", "10.10", "250.00", "9999999999999999.99"))
                )
            case "date":
                return day(self.random.randrange(260, 290))
            case "string":
                typical_values = next(
                    (
                        texts
                        for suffix, texts in TEXTS_BY_SUFFIX.items()
                        if field.name.endswith(suffix)
                    ),
                    ("A", "b"),
                )
                return choice(
                    EDGE_CASE_TEXTS if self.random.random() < 0.2 else typical_values
                )
            case _:
                hours = 4 * self.random.randrange(120)
                return datetime(2024, 9, 20) + timedelta(
                    hours=hours, microseconds=choice((0, 0, 0, 1, 500000))
                )

    def _lines(self):
        sources = {
            entity.name: (entity.columns, [row[:-1] for row in self._rows(entity)])
            for entity in CSV_ENTITIES
        }
        field_values = ("1", "1", "2", "3", "10", "2.0", "03", "4", "a,b", None)
        for source, header in CALL_CENTER_HEADERS.items():
            columns = header.split(",")
            sources[source] = columns, [
                [self.random.choice(field_values) for _ in columns] for _ in range(12)
            ]
        blank_file_row = (0, "coverage", "blank.csv", 2, "coverage_sk", " ", day(31))
        return [blank_file_row] + [
            line
            for source, (columns, rows) in sources.items()
            for file_no in range(4)
            for line in self._file(source, file_no, columns, rows[file_no::4])
        ]

    def _file(self, source, file_no, columns, rows):
        """Build one CSV file's landing rows. File 0 matches the schema; the others reverse, add or drop columns."""
        header, *records = [
            (
                list(values),
                list(values)[::-1],
                [*values, "source_system_cd"],
                list(values)[:-1],
            )[file_no]
            for values in (columns, *rows)
        ]
        body = [",".join(map(_csv_field, record)) for record in records]
        body += ["", "  ", body[0] + ",surplus", "1", "," * (len(header) - 1)]
        header_text = ",".join(header).upper() if file_no == 1 else ",".join(header)
        return [
            (
                next(self.line_ids),
                source,
                f"{source} {file_no}.csv",
                line_no,
                header_text,
                line,
                day(file_no * 100 + 31),
            )
            for line_no, line in enumerate(body, start=2)
        ]

    def _grants(self):
        principals = ("ann", "Ann", "ann ", "bob", "Zoë", "analysts")
        actions = ("SELECT", "SELECT", "select", "ALL PRIVILEGES")
        tables = ("silver.agents", "silver.customers", "bronze.party")
        return [
            [self.random.choice(values) for values in (principals, actions, tables)]
            for _ in range(40)
        ]


def _csv_field(value):
    text = "" if value is None else str(value).replace("\n", " ")
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def _write_parquet(output_dir, table_name, rows, schema):
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)),
        output_dir / f"{table_name}.parquet",
    )
