"""Input table schemas and schema validation."""

from collections.abc import Collection

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing from a source or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RELATION = _build_schema(
    phone=StringType(),
    receiverphone=StringType(),
    first_call_time=LongType(),
    last_call_time=LongType(),
    total_num=LongType(),
    durations_time=LongType(),
    dt=StringType(),
)
ACCOUNTS = _build_schema(
    phone_no=StringType(), uuid=StringType(), created_at=StringType()
)
FLAGGED = _build_schema(phone=StringType(), createdate=StringType())
REVIEW_LINES = _build_schema(line=StringType())
CALLS = _build_schema(
    call_id=LongType(),
    phone=StringType(),
    receiverphone=StringType(),
    call_time=LongType(),
    talk_seconds=LongType(),
    received_at=TimestampNTZType(),
)
CANONICAL_EDGES = _build_schema(a=LongType(), b=LongType())


def check_schema(
    actual: StructType, expected: StructType, source: str, untyped: Collection[str] = ()
) -> None:
    """Validate a schema, raising a ``SchemaError`` that lists all missing columns and type mismatches.

    Extra columns are allowed. Columns in ``untyped`` are checked for presence only.
    """
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType and field.name not in untyped:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
