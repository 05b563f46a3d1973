"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    """doc it key size score spans matches shard bit block copies digest words component
    component_id toxic host path tokens length rank step json a.b""".split()
)


def make_dataframe(spark, rows, schema):
    """Build a multi-partition DataFrame from null-padded tuples and add conflicting columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def documents(spark, rows):
    """Build a documents DataFrame from tuples of id, text and optional language and source."""
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def read_table_rows(folder, name, *columns):
    """Read the given columns of a table as tuples, without Spark."""
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def words(seed, count, vocabulary=5000):
    """Generate a deterministic list of synthetic words from a seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(seed, original, num_edits, vocabulary=5000):
    """Return a copy of the words with random insertions, deletions and substitutions."""
    rng, result = random.Random(seed), list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(result))
        word = f"w{rng.randrange(vocabulary)}"
        result[pos : pos + 1] = rng.choice([[word], [], [word, result[pos]]])
    return result


def normalize_row_order(rows):
    """Return the rows as sorted strings for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def uses_python_workers(df):
    """Return whether the DataFrame's physical plan uses Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
