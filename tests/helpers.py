"""Test helpers for building small DataFrames, inspecting results and injecting failures."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.sql import with_shared_views
from isotherm.sources.tables import create_local_df
from tests.comparison import run_sql


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a non-empty sequence of rows."""
    return create_local_df(spark, schema, *map(list, zip(*rows)))


def count_rows_by_value(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def run_sql_as_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query, which may use the shared views, and return a pandas DataFrame."""
    return run_sql(with_shared_views(sql), data_dir).to_pandas()


def read_file_contents(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under a directory, keyed by relative path."""
    paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


@contextmanager
def off_limits(folder: Path, *patterns: str) -> Iterator[None]:
    """Check that the block neither reads nor rewrites files matching the glob patterns.

    The files are zero-filled while the block runs and restored afterwards.
    """
    backups = {
        path: path.read_bytes()
        for pattern in patterns
        for path in folder.rglob(pattern)
    }
    assert all(any(folder.rglob(pattern)) for pattern in patterns)
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        assert path.read_bytes() == bytes(len(content))
        path.write_bytes(content)
    assert {path for pattern in patterns for path in folder.rglob(pattern)} == set(
        backups
    )


@contextmanager
def crash(owner: object, method: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a method call and assert that the block raises it."""
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
