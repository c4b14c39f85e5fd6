import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartwheel.session import local_session
from cartwheel.sources.tables import SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "timestamp": pa.timestamp("us"), "boolean": pa.bool_()}


def arrow_schema(name):
    names = {"LongType()": "long", "IntegerType()": "int", "DoubleType()": "double", "StringType()": "string",
             "TimestampType()": "timestamp", "BooleanType()": "boolean"}
    return pa.schema([(f.name, _ARROW[names[repr(f.dataType)]]) for f in SCHEMAS[name].fields])


@pytest.fixture(scope="session")
def spark():
    yield local_session(4, partitions=4, app="cartwheel-tests")


@pytest.fixture
def table_dir(tmp_path):
    """Write small tables under their names and return the folder."""

    def write(**tables):
        for name, rows in tables.items():
            schema = arrow_schema(name)
            cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema)}
            pq.write_table(pa.table(cols, schema=schema), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write


def rows(df, order=None):
    """Collected rows as sorted tuples."""
    return sorted(tuple(r) for r in df.collect()) if order is None else [tuple(r) for r in df.orderBy(*order).collect()]
