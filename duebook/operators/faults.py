"""Locate the record, column and value that caused a file to fail validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    concat,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from duebook.functions.parsing import european_number, is_bad_number
from duebook.model import NUMBER_COLUMNS
from duebook.operators.records import split_records
from duebook.operators.validation import has_invalid_sale_date
from duebook.sizing import join_per_file

VALIDATED_COLUMNS = ("numero_contrato", "fecha_venta", *NUMBER_COLUMNS)
ERROR_LOCATION_COLUMNS = ("posicion", "columna", "valor")


def with_error_locations(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add ``ERROR_LOCATION_COLUMNS`` for the first occurrence of each validated file's ``fallo``.

    ``records_df`` only needs the records of invalid files, with their positions as ``registro_id``.
    """
    error_type = col("fallo")
    position = col("registro_id").alias("posicion")
    record_error = array_min(
        F.filter(detect_record_errors(), lambda e: e["fallo"] == error_type)
    )
    contract = when(error_type == "duplicate", col("numero_contrato")).alias(
        "numero_contrato"
    )
    per_contract_df = (
        split_records(records_df, files_df, VALIDATED_COLUMNS, ["fallo"])
        .select("archivo_id", contract, position, record_error.alias("at"))
        .groupBy("archivo_id", "numero_contrato")
        .agg(
            count("numero_contrato").alias("copies"),
            F.min("posicion").alias("posicion"),
            F.min(when(isnotnull("at"), struct("posicion", "at"))).alias("first"),
        )
    )
    duplicate = struct(
        "posicion", build_error_struct("duplicate", "numero_contrato").alias("at")
    )
    first_error = F.min(
        when(col("copies") > 1, duplicate).otherwise(col("first"))
    ).alias("first")
    location = (
        when(error_type == "date", build_error_struct("date", "nombre_archivo"))
        .when(error_type == "header", build_error_struct("header", "encabezado"))
        .otherwise(col("first.at"))
    )
    joined_df = join_per_file(
        files_df, per_contract_df.groupBy("archivo_id").agg(first_error), "archivo_id"
    )
    joined_df = joined_df.withColumn("at", location)
    return joined_df.select(files_df["*"], "first.posicion", "at.columna", "at.valor")


def detect_record_errors() -> Column:
    """Return an array of a parsed record's row-level errors, excluding cross-record checks."""
    number_errors = F.filter(
        array(*(build_error_struct("number", name) for name in NUMBER_COLUMNS)),
        lambda field: is_bad_number(field["valor"], european_number(field["valor"])),
    )
    other_errors = array(
        when(~col("well_formed"), build_error_struct("record", "texto")),
        when(has_invalid_sale_date(), build_error_struct("sale_date", "fecha_venta")),
    )
    return concat(number_errors, array_compact(other_errors))


def build_error_struct(error_type: str, column: str) -> Column:
    """Build a struct of the column name, the error type and the column's raw value."""
    return struct(
        lit(column).alias("columna"),
        lit(error_type).alias("fallo"),
        col(column).alias("valor"),
    )
