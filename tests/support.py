"""Helpers for building small test inputs and comparing results."""

import os
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meritline.sources.tables import SCHEMAS

Cost = namedtuple("Cost", "read written")


def day(n):
    """Return the date of day ``n``, where day 1 is 1 January 2015."""
    return date(2014, 12, 31) + timedelta(days=n)


def moment(n):
    """Return the timestamp of the n-th load."""
    return datetime(2016, 1, 1, tzinfo=UTC) + timedelta(days=n)


def make_post(post_id, post_type, user_id, tags=None, on=1, load=1, **extra_fields):
    """Build a ``forum_posts`` row."""
    base_fields = {
        "post_id": post_id,
        "post_type": post_type,
        "user_id": user_id,
        "tags_raw": tags,
    }
    return {
        **base_fields,
        "created_on": day(on),
        "loaded_at": moment(load),
        **extra_fields,
    }


def make_question(post_id, user_id, tags, accepts=None, **kwargs):
    return make_post(post_id, 1, user_id, tags, accepted_answer_id=accepts, **kwargs)


def answer(post_id, user_id, parent_id, **kwargs):
    return make_post(post_id, 2, user_id, parent_id=parent_id, **kwargs)


def vote(vote_id, post_id, vote_type=2, on=1, load=1):
    """Build a ``forum_votes`` row."""
    base_fields = {"vote_id": vote_id, "post_id": post_id, "vote_type": vote_type}
    return {**base_fields, "created_on": day(on), "loaded_at": moment(load)}


def make_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, records):
    """Create a DataFrame from tuples or dicts. ``schema`` is DDL or an input table name."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), records))


def write_tables(output_dir, **records):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, records.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_dump(output_dir, name, lines, age=0):
    """Write a dump file with its modification time set ``age`` days before a fixed timestamp."""
    output_dir.mkdir(parents=True, exist_ok=True)
    (output_dir / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    mtime = moment(-age).timestamp()
    os.utime(output_dir / name, (mtime, mtime))
    return str(output_dir)


def rows(result, *columns):
    """Collect a DataFrame into a sorted list of tuples, nulls first."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        map(tuple, selected_df.collect()), key=lambda r: [(v is not None, v) for v in r]
    )


def run_sql(sql, data_dir):
    """Run DuckDB SQL over a directory of input tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order. Floats must agree to 12 digits."""
    assert _normalize_field_types(actual.schema) == _normalize_field_types(
        expected.schema
    )
    actual_rows, expected_rows = (
        sorted(map(_split_exact_and_floats, t.to_pylist())) for t in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in side) for side in (actual_rows, expected_rows)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:3], missing[:3]) == ([], [])
    floats = [
        [value for _, values in side for value in values]
        for side in (actual_rows, expected_rows)
    ]
    np.testing.assert_allclose(*floats, rtol=1e-12, equal_nan=False)


def physical_plan(result):
    """Return the current physical plan as text, including any adaptive execution changes so far."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(result):
    """Execute a query and return its final physical plan."""
    result.collect()
    return physical_plan(result)


def measure_record_io(spark, action):
    """Return the number of records Spark reads from and writes to files while ``action`` runs.

    Uses executor metrics because they cover the whole session, unlike the list of recent stages.
    """
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    counters = [
        registry.getCounters()[name] for name in ("recordsRead", "recordsWritten")
    ]
    initial_counts = [counter.getCount() for counter in counters]
    action()
    return Cost(
        *[
            counter.getCount() - start
            for counter, start in zip(counters, initial_counts)
        ]
    )


def count_records_read(spark, action):
    return measure_record_io(spark, action).read


def count_jvm_calls(spark, action):
    """Count the Py4J method calls from Python to the JVM while ``action`` runs."""
    client = spark.sparkContext._gateway._gateway_client
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_spy:
        action()
    return sum(
        call.args[0].startswith(CALL_COMMAND_NAME) for call in send_spy.call_args_list
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _normalize_field_types(fields):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        return (
            _normalize_field_types(data_type)
            if pa.types.is_struct(data_type)
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in fields]


def _split_exact_and_floats(row):
    """Return the row as a string with floats masked out, and the list of those floats."""
    floats = []

    def mask_floats(value):
        if isinstance(value, float):
            floats.append(value)
            return ...
        if isinstance(value, dict):
            value = list(value.values())
        return (
            [mask_floats(item) for item in value] if isinstance(value, list) else value
        )

    return repr(mask_floats(row)), floats
