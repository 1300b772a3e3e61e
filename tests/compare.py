"""Running SQL over a data folder in DuckDB, and comparing two results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of ``sql`` with every table of the data folder as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def _comparable(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    table = pa.table(columns, names=table.column_names)
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in exact_first])


def _same(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """What differs in columns, types or rows, or '' if nothing does."""
    actual, expected = _comparable(actual), _comparable(expected)
    if actual.schema != expected.schema:
        return f"columns\n{actual.schema}\nare not\n{expected.schema}"
    if actual.equals(expected):
        return ""
    got, wanted = (
        list(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    if len(got) != len(wanted):
        extra = list(Counter(got) - Counter(wanted))
        missing = list(Counter(wanted) - Counter(got))
        return f"{len(got)} rows for {len(wanted)}; extra {extra[:3]}, missing {missing[:3]}"
    return "; ".join(
        [f"{a} is not {b}" for a, b in zip(got, wanted) if not all(map(_same, a, b))][
            :3
        ]
    )
