"""Test helpers for building small input tables and comparing results."""

import itertools
import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import dataset

from brimwatch import tables
from brimwatch.vocabulary import MEASURES

NAN = float("nan")
START = datetime(2013, 8, 12)
DAY = timedelta(days=1)

INPUT_TABLES = (
    tables.TRACE_FILES,
    tables.TRACE_LINES,
    tables.VM_SAMPLES,
    tables.VM_PLACEMENTS,
    tables.CLUSTER_SPECS,
    tables.CAPACITY_READINGS,
    tables.DEMAND_PLANS,
    tables.REPORT_LINES,
    tables.ALLOWED_LABELS,
    tables.SAVED_VIEWS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_ids = itertools.count(1)


def to_arrow(table, rows):
    """Build an Arrow table from dicts (missing columns become null) or tuples in column order."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, rows):
    """Create a DataFrame with the schema of `table`, which is a `Table` or a DDL string."""
    table = tables.Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def write_tables(folder, **rows):
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, rows.pop(table.name, [])), f"{folder}/{table.name}.parquet"
        )
    assert not rows, f"no such input tables: {list(rows)}"
    return str(folder)


def add_part_file(folder, table, rows):
    """Add a Parquet part file to the table's directory."""
    table_dir = Path(folder, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), table_dir / f"part-{next(_ids):08d}.parquet")


def read_stored_rows(folder, table):
    """Read a Parquet table without Spark, moving any `month` partition column to its position in the schema."""
    path = Path(folder, f"{table.name}.parquet")
    if not any(path.glob("month=*")):
        return pq.read_table(path).to_pylist()
    rows = pq.read_table(
        path,
        partitioning=dataset.partitioning(
            pa.schema({"month": pa.date32()}), flavor="hive"
        ),
    )
    return (
        rows.drop_columns("month")
        .add_column(table.columns.index("month"), "month", rows["month"])
        .to_pylist()
    )


def sample(vm_id="vm", at=START, **values):
    defaults = {
        "trace_type": "fastStorage",
        "received_at": at,
        **dict.fromkeys(MEASURES, 1.0),
    }
    return {
        "sample_id": next(_ids),
        "vm_id": vm_id,
        "sample_time": at,
        **defaults,
        **values,
    }


def nth_day(number):
    return START.date() + number * DAY


def make_reading(cluster, number, used, usable=100.0, growth=0.0, **values):
    return {
        "reading_id": next(_ids),
        "cluster_name": cluster,
        "reading_date": nth_day(number),
        "used_capacity_tb": used,
        "usable_capacity_tb": usable,
        "net_new_storage_tb": growth,
        "reported_at": START + (number + 1) * DAY,
        **values,
    }


def readings(cluster, values, **overrides):
    return [
        make_reading(cluster, day, value, **overrides)
        for day, value in enumerate(values)
    ]


def make_cluster_spec(cluster, **values):
    return {
        "cluster_name": cluster,
        "datacenter": "North",
        "business_unit": "Sales",
        "storage_platform": "SAN",
        "raw_capacity_tb": 1000.0,
        "usable_ratio": 0.75,
        "protection_overhead_pct": 15.0,
        "metadata_overhead_pct": 4.0,
        "reserved_capacity_pct": 6.0,
        "starting_fraction": 0.5,
        "inventory_type": "Simulated",
        **values,
    }


HEADER = ";\t".join(["Timestamp [ms]", *MEASURES])


def make_trace_line(epoch=1376314846, read=3, write=7, separator=";\t"):
    return separator.join(
        map(
            str,
            [
                epoch,
                2,
                5200.0,
                104.0,
                2.0,
                "8.388608E6",
                4194304.0,
                read,
                write,
                0.5,
                1.5,
            ],
        )
    )


def make_delivery(files):
    """Build rows for both trace tables from a mapping of paths to lines, with file arrival times one hour apart."""
    return {
        "trace_files": [
            (path, START + timedelta(hours=index)) for index, path in enumerate(files)
        ],
        "trace_lines": to_numbered_lines(files),
    }


def to_numbered_lines(files):
    return [
        (path, number, text)
        for path, lines in files.items()
        for number, text in enumerate(lines, start=1)
    ]


def write_files(root, files):
    """Write files under `root` from a mapping of relative paths to contents (bytes or a list of lines)."""
    Path(root).mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(
            content
            if isinstance(content, bytes)
            else "".join(f"{text}\n" for text in content).encode()
        )
    return str(root)


def read_csv_lines(folder, name):
    """Return the header and data lines of a stored CSV table, in part file order."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(folder, f"{name}.csv").glob("part-*"))
    ]
    return parts[0][0], [text for part in parts for text in part[1:]]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            spark.conf.set(name, value)


@contextmanager
def recorded_steps(spark, kind):
    """Yield a list that is populated on exit with descriptions of the `kind` plan nodes executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    descriptions = []

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    baseline_id = get_last_execution_id()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        yield descriptions
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions += [
            text
            for index in range(nodes.size())
            if (text := nodes.apply(index).desc()).startswith(kind)
        ]


def record_scans(spark):
    return recorded_steps(spark, "FileScan")


def job_count(spark):
    """Return the number of Spark jobs the session has run so far."""
    return spark._jsc.sc().dagScheduler().numTotalJobs()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_records(df):
    return [SimpleNamespace(**row) for row in collect_dicts(df)]


def collect_by_key(df, *key_columns):
    """Collect `df` into a dict keyed by `key_columns`, asserting that the keys are unique."""
    rows = collect_records(df)
    keys = [tuple(getattr(row, name) for name in key_columns) for row in rows]
    assert len(set(keys)) == len(rows), f"{key_columns} is not unique"
    return {
        key if len(key_columns) > 1 else key[0]: row for key, row in zip(keys, rows)
    }


def violations(checks_df):
    """Return the violation count of each failed check, keyed by check name."""
    return {
        row.check_name: row.violations
        for row in collect_records(checks_df)
        if not row.passed
    }


def connect_duckdb(folder, **options):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config=options)
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def run_sql(folder, sql):
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and isinstance(actual, date) == isinstance(expected, date)


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts have the same rows and column order, ignoring row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
