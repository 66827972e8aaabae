"""Field specs, the table they declare, and appends that refuse NULL in REQUIRED columns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, TimestampNTZType

from roadspeed.operators.specs import FieldSpec, schema_rows, table_schema

def specs():
    return [
        FieldSpec("id", "INTEGER"),
        FieldSpec("note", "STRING", "NULLABLE"),
        FieldSpec("tags", "STRING", "REPEATED"),
        FieldSpec("windowStart", "TIMESTAMP", None, F.col("w.start").cast("timestamp_ntz")),
    ]


def test_schema_from_specs(spark):
    s = table_schema(specs())
    assert [f.name for f in s.fields] == ["id", "note", "tags", "windowStart"]
    assert s["id"].dataType == LongType() and not s["id"].nullable
    assert s["note"].dataType == StringType() and s["note"].nullable
    assert s["tags"].dataType == ArrayType(StringType(), containsNull=False) and not s["tags"].nullable
    assert s["windowStart"].dataType == TimestampNTZType()


def test_repeated_names_and_unknown_types_are_refused():
    with pytest.raises(ValueError):
        table_schema([FieldSpec("a", "STRING"), FieldSpec("a", "STRING")])
    with pytest.raises(ValueError):
        table_schema([FieldSpec("a", "GEOGRAPHY")])


def test_schema_rows_report_refused_targets(spark):
    rows = [("t1", 0, "a", "integer", "required"), ("t1", 1, "b", "FLOAT64", None),
            ("t2", 0, "a", "BYTES", None), ("t3", 0, "a", "STRING", None), ("t3", 1, "a", "STRING", None),
            ("t4", 0, "a", "STRING", "SOMETIMES")]
    specs = spark.createDataFrame(rows, "target string, position int, name string, field_type string, mode string")
    fields, refused = schema_rows(specs)
    assert sorted((r["target"], r["name"], r["data_type"], r["nullable"]) for r in fields.collect()) == [
        ("t1", "a", "bigint", False), ("t1", "b", "double", False)]
    assert sorted((r["target"], r["reason"]) for r in refused.collect()) == [
        ("t2", "unknown_type"), ("t3", "repeated_name"), ("t4", "unknown_mode")]
