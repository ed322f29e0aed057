"""Test helpers for building small tables and files and comparing results."""

import io
import math
import threading
import zipfile
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhall.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input schema. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def table(spark, name, *rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def read_files(root):
    """Return the bytes of each file under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_current_tree(output):
    """Return the text of each file in the site's current tree, keyed by relative path."""
    tree = output / "site_files" / (output / "site_files" / "CURRENT").read_text()
    return {
        str(path.relative_to(tree)): path.read_text("utf-8")
        for path in tree.rglob("*")
        if path.is_file()
    }


def query(data_dir, statement):
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(statement)


def collect_rows(result):
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for floats."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def evaluate(spark, expression, values, dtype="string"):
    """Evaluate ``expression`` on a DataFrame whose column ``x`` holds ``values``."""
    df = spark.createDataFrame(
        pa.table({"x": pa.array(list(values), _ARROW_TYPES[dtype])}), f"x {dtype}"
    )
    return [value for (value,) in df.select(expression).collect()]


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_the_executor(spark):
    """Simulate executor loss by unregistering all shuffle output during every third Spark job."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_faults():
        while not stop_event.wait(0.02):
            if (
                new_jobs := {
                    job_id
                    for job_id in status_tracker.getActiveJobsIds()
                    if job_id % 3 == 0
                }
                - affected_jobs
            ):
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=inject_faults)
    fault_injector.start()
    try:
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            yield
    finally:
        stop_event.set()
        fault_injector.join()
    assert affected_jobs


def xlsx_from_xml(sheets, shared_strings=""):
    """Build XLSX bytes from a mapping of sheet names to row XML."""
    buffer = io.BytesIO()
    entries = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheets, 1)
    )
    rels = f'<Relationship Id="rId0" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for n, rows in enumerate(sheets.values(), 1):
            rels += f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet{n}.xml"/>'
            sheet = f'<worksheet xmlns="{_SHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{n}.xml", sheet)
        workbook = f'<workbook xmlns="{_SHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{_RELATIONSHIPS_NS}">{rels}</Relationships>',
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{_SHEET_NS}">{shared_strings}</sst>'
        )
    return buffer.getvalue()


def xlsx(sheets):
    """Build XLSX bytes from a mapping of sheet names to rows of strings. Use None for an empty cell."""

    def row_to_xml(row_no, row):
        cells = "".join(
            f'<c r="{chr(ord("A") + col_index)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for col_index, text in enumerate(row)
            if text is not None
        )
        return f'<row r="{row_no}">{cells}</row>'

    return xlsx_from_xml(
        {
            name: "".join(row_to_xml(*row) for row in enumerate(rows, 1))
            for name, rows in sheets.items()
        }
    )
