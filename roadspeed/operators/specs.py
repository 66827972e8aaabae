"""Field specs: a destination table declared as (name, type, mode, value) entries.

The same specs give the table's Spark schema, the projection that builds its
rows, and the check that REQUIRED columns hold no NULL before a write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared type names (case-insensitive) and the Spark type each stores as.
TYPE_NAMES = {
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "STRING": "string",
    "TIMESTAMP": "timestamp_ntz",
}

SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}

NULLABLE, REQUIRED, REPEATED = "NULLABLE", "REQUIRED", "REPEATED"
MODES = (NULLABLE, REQUIRED, REPEATED)


@dataclass(frozen=True)
class FieldSpec:
    """One column of a destination table.

    ``mode`` None means REQUIRED. ``value`` is the column expression that fills
    it; it may read any input column, the window bounds included, and defaults
    to the input column of the same name.
    """

    name: str
    field_type: str
    mode: str | None = None
    value: Column | str | None = None

    @property
    def effective_mode(self) -> str:
        return (self.mode or REQUIRED).upper()

    @property
    def required(self) -> bool:
        return self.effective_mode == REQUIRED

    def data_type(self) -> DataType:
        base = spark_type_name(self.field_type)
        if base is None:
            raise ValueError(f"unknown field type {self.field_type!r} for {self.name}")
        if self.effective_mode not in MODES:
            raise ValueError(f"unknown mode {self.mode!r} for {self.name}")
        t = SPARK_TYPES[base]
        return ArrayType(t, containsNull=False) if self.effective_mode == REPEATED else t

    def struct_field(self) -> StructField:
        return StructField(self.name, self.data_type(), nullable=self.effective_mode == NULLABLE)


def spark_type_name(field_type: str | None) -> str | None:
    """Spark SQL name of a declared type, or None when it is not known."""
    if field_type is None:
        return None
    return TYPE_NAMES.get(field_type.strip().upper())


def table_schema(specs: Sequence[FieldSpec]) -> StructType:
    """The table schema the specs declare, in their order; duplicate names are refused."""
    names = [s.name for s in specs]
    if len(set(names)) != len(names):
        raise ValueError(f"a column name is declared twice: {names}")
    return StructType([s.struct_field() for s in specs])


def castable(t: DataType) -> DataType:
    """The type to cast a value to: arrays are cast with nullable elements.

    Spark refuses a cast that narrows element nullability; the REPEATED
    declaration still says elements are never NULL.
    """
    return ArrayType(t.elementType, containsNull=True) if isinstance(t, ArrayType) else t


def project_fields(df: DataFrame, specs: Sequence[FieldSpec]) -> DataFrame:
    """Build each declared column from its value expression, cast to its type."""
    cols = []
    for s in specs:
        value = s.value if s.value is not None else s.name
        expr = F.col(value) if isinstance(value, str) else value
        cols.append(expr.cast(castable(s.data_type())).alias(s.name))
    return df.select(*cols)


def null_required(schema: StructType) -> Column:
    """Array of the REQUIRED column names that are NULL in a row (empty when none)."""
    flags = [F.when(F.col(f.name).isNull(), F.lit(f.name)) for f in schema.fields if not f.nullable]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def specs_of_target(sink_fields: DataFrame, target: str) -> list[FieldSpec]:
    """Read one target's specs from a spec table, in position order.

    Spec tables are small, fixed metadata (a few rows per target), so reading
    them on the driver is the same as reading a job's configuration.
    """
    rows = (
        sink_fields.where(F.col("target") == target)
        .select("position", "name", "field_type", "mode")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [FieldSpec(r["name"], r["field_type"], r["mode"]) for r in rows]


def schema_rows(sink_fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Derive every target's schema from a spec table, as a Spark job.

    Returns ``(fields, refused)``: one row per field of each accepted target
    (``target, position, name, data_type, nullable``), and one row per refused
    target with the reason (unknown type, unknown mode, or a repeated name).
    """
    specs = sink_fields.select("target", "position", "name", "field_type", "mode").distinct()
    t = F.upper(F.trim(F.col("field_type")))
    base = F.lit(None).cast("string")
    for declared, spark_name in TYPE_NAMES.items():
        base = F.when(t == declared, F.lit(spark_name)).otherwise(base)
    mode = F.upper(F.trim(F.coalesce(F.col("mode"), F.lit(REQUIRED))))
    typed = specs.withColumn("_base", base).withColumn("_mode", mode)
    data_type = F.when(F.col("_mode") == REPEATED, F.concat(F.lit("array<"), F.col("_base"), F.lit(">"))).otherwise(
        F.col("_base")
    )
    typed = typed.withColumn("data_type", data_type).withColumn("nullable", F.col("_mode") == NULLABLE)
    problems = typed.groupBy("target").agg(
        F.count_if(F.col("_base").isNull()).alias("_bad_types"),
        F.count_if(~F.col("_mode").isin(*MODES)).alias("_bad_modes"),
        (F.count(F.lit(1)) - F.count_distinct("name")).alias("_repeats"),
    )
    reason = (
        F.when(F.col("_bad_types") > 0, F.lit("unknown_type"))
        .when(F.col("_bad_modes") > 0, F.lit("unknown_mode"))
        .when(F.col("_repeats") > 0, F.lit("repeated_name"))
    )
    verdicts = problems.withColumn("reason", reason).select("target", "reason")
    fields = (
        typed.join(verdicts.where(F.col("reason").isNull()).select("target"), "target", "left_semi")
        .select("target", F.col("position").cast("int"), "name", "data_type", "nullable")
    )
    refused = verdicts.where(F.col("reason").isNotNull())
    return fields, refused
