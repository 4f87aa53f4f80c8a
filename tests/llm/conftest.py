"""Fixture for running the built-in reports on test-defined tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.llm.queries import TABLES


@pytest.fixture
def folder_of(spark, tmp_path):
    """Write corpus tables as Parquet and return the directory. Omitted columns are null; omitted tables are empty."""

    def write_tables(**rows_by_table) -> str:
        for name, ddl in TABLES.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [
                dict(zip(schema.names, row)) for row in rows_by_table.get(name, ())
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables
