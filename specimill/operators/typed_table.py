"""Convert stored specimen objects to a table with the source's columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specimill.functions import objects
from specimill.model import OCCURRENCE_TYPE
from specimill.operators import lookups
from specimill.operators.changes import RowSource
from specimill.operators.parsing import with_column_no_pushdown
from specimill.operators.specimens import CONTENT_FIELDS, SOURCE_COLUMNS

# SQL templates that validate and cast a field's text ({0}). Plain casts would be too permissive.
_INTEGER_CAST_SQL = r"if({0} RLIKE r'\A-?[0-9]+\z', try_cast({0} AS %s), NULL)"
_CAST_SQL_BY_TYPE = {
    "string": "{0}",
    "int": _INTEGER_CAST_SQL % "int",
    "bigint": _INTEGER_CAST_SQL % "bigint",
    "double": r"""if({0} RLIKE r'\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z'
        AND abs(try_cast({0} AS double)) < double('inf'), try_cast({0} AS double), NULL)""",
}
_DATE_TO_MILLIS_SQL = r"""if({0} RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z',
    1000 * bigint(try_cast({0} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01 00:00:00'), NULL)"""


def build_specimen_table(
    store: RowSource, modulus: int, source_schema: StructType
) -> DataFrame:
    """Return ``id``, ``modified_on`` and the source columns for each valid occurrence object.

    User edits can leave arbitrary values in a field. A value that cannot be cast to its column's
    type is counted in ``unfit_fields`` and becomes null, like a missing field.
    """
    raw_exprs = {
        name: f"texts['{field}']" for name, field in zip(SOURCE_COLUMNS, CONTENT_FIELDS)
    }
    templates = {
        name: _CAST_SQL_BY_TYPE[source_schema[name].dataType.simpleString()]
        for name in raw_exprs
    }
    templates["eventdate"] = _DATE_TO_MILLIS_SQL
    cast_exprs = [
        f"{sql.format(raw_exprs[name])} AS {name}" for name, sql in templates.items()
    ]
    cast_cols = [
        name for name, sql in templates.items() if sql != _CAST_SQL_BY_TYPE["string"]
    ]
    failure_count_sql = " + ".join(
        f"int({name} IS NULL AND {raw_exprs[name]} IS NOT NULL)" for name in cast_cols
    )

    def to_typed_rows(df: DataFrame) -> DataFrame:
        valid_objects = lookups.get_valid_objects(df, modulus, "type", "metadata")
        occurrences = valid_objects.where(F.col("object.type") == OCCURRENCE_TYPE)
        return (
            with_column_no_pushdown(
                occurrences, "texts", objects.field_texts(F.col("object_json"))
            )
            .selectExpr(
                "row_key",
                "texts",
                "id",
                "object.metadata.modifiedOn modified_on",
                *cast_exprs,
            )
            .withColumn("unfit_fields", F.expr(failure_count_sql))
            .drop("texts")
        )

    return store.transform(to_typed_rows).drop("row_key")
