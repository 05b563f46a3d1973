"""Read and write the NDJSON bulk-action format for indexing many documents in one request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specimill.functions import json_text
from specimill.functions.columns import replace_line_breaks

# An action line is {"index":{"_id":<id as a JSON string>}}. Its document follows on the next line.
_ACTION_PREFIX = '{"index":{"_id":'
_ACTION_SUFFIX = "}}"

ACTIONS_PER_FILE = 10_000


def format_index_action(doc_id: Column, doc_json: Column) -> Column:
    """Format an index action line and its document line, without a trailing newline."""
    return F.concat(
        F.lit(_ACTION_PREFIX),
        json_text.quoted(doc_id),
        F.lit(_ACTION_SUFFIX + "\n"),
        replace_line_breaks(doc_json),
    )


def write_bulk_actions(
    documents: DataFrame, path: str, actions_per_file: int = ACTIONS_PER_FILE
) -> None:
    """Write ``doc_id`` and ``doc_json`` rows as files that can each be sent as one bulk request.

    Both lines of an action form a single Spark record, so they are never split across files.
    """
    actions = documents.select(format_index_action(F.col("doc_id"), F.col("doc_json")))
    actions.write.option("maxRecordsPerFile", actions_per_file).text(path, lineSep="\n")


def read_bulk_actions(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``action_line`` and ``doc_json`` for each action under ``path``.

    Lines are paired using a window partitioned by file; the writer limits each file's length.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("action_line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    file_window = Window.partitionBy("file_path").orderBy(
        "file_block_start", "position"
    )
    window_cols = {
        "line_no": F.row_number().over(file_window),
        "doc_json": F.lead("action_line").over(file_window),
    }
    doc_id = F.from_json("action_line", "index struct<_id:string>")["index"]["_id"]
    return (
        lines.withColumns(window_cols)
        .where(F.col("line_no") % 2 == 1)
        .select(doc_id.alias("doc_id"), "action_line", "doc_json")
    )
