"""Read and write JSON Lines in the public response format.

Keys follow column order, and nulls are omitted. Decimals are serialized as plain-notation strings
because most parsers lose precision on JSON numbers. Timestamps use RFC 3339 in UTC.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StructType,
    TimestampType,
)

from tidemark.functions.amounts import plain_text
from tidemark.functions.display import instant_text

PRIVATE_COLUMNS = ("raw_balance",)


def to_export_format(
    df: DataFrame, private: Collection[str] = PRIVATE_COLUMNS
) -> DataFrame:
    """Drop ``private`` columns and format decimals and timestamps as strings."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return positional_df.select(
        *(
            _format_export_value(positional_df[index], field.dataType).alias(field.name)
            for index, field in enumerate(df.schema)
            if field.name not in private
        )
    )


def export_json(df: DataFrame, path: str, compression: str = "gzip") -> StructType:
    """Write ``df`` to a new directory as JSON Lines and return the exported schema.

    Keys and addresses repeat on every line, so the files are compressed unless ``compression`` is
    ``"none"``.
    """
    export_df = to_export_format(df)
    export_df.write.option("zlib.compress.level", "BEST_SPEED").json(
        path, compression=compression
    )
    return export_df.schema


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each exported object into columns, keeping the raw line as ``json_line``."""
    parsed = F.from_json("value", schema, {"mode": "FAILFAST"})
    lines = spark.read.text(path).select(
        parsed.alias("object"), F.col("value").alias("json_line")
    )
    return lines.select("object.*", "json_line")


def read_exported(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an export and cast its columns back to their original types in ``like``."""
    raw_df = spark.read.schema(to_export_format(like).schema).json(
        path, mode="FAILFAST"
    )
    schema = like.schema.toNullable()
    return raw_df.select(
        *(raw_df[name].cast(schema[name].dataType) for name in raw_df.columns)
    )


def _format_export_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case DecimalType():
            return plain_text(value)
        case TimestampType():
            return instant_text(value)
        case ArrayType():
            return F.transform(
                value,
                lambda element: _format_export_value(element, data_type.elementType),
            )
        case StructType():
            fields = (
                _format_export_value(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case _:
            return value
