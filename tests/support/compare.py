"""Compare a DataFrame with expected rows, ignoring row order but counting duplicates."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

from tests.expected.terms import canonical_text


def collect_rows(df, as_json=()):
    """Collect rows as tuples, canonicalizing the JSON strings (or arrays of them) in the ``as_json`` columns."""

    def normalize(name, value):
        if name not in as_json:
            return value
        return (
            tuple(map(canonical_text, value))
            if isinstance(value, list)
            else canonical_text(value)
        )

    column_names = df.columns
    return [tuple(map(normalize, column_names, row)) for row in df.collect()]


def assert_same_rows(df, expected, as_json=()):
    actual = Counter(collect_rows(df, as_json))
    expected = Counter(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows such as {sorted(unexpected, key=repr)[:3]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=repr)[:3]}"
    )


def column_types(df):
    """Return the schema as a comma-separated string of column names and types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configs, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
