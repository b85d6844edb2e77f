"""Dry-run checks on delivered files: what would load, what would not, and why.

``files`` and ``records`` are the rows of the delivery tables, or of real files as ``report_files``
reads them. These reports use the same operators as the daily load, so they predict its outcome.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    arrays_zip,
    col,
    count,
    inline,
    isnotnull,
    lag,
    posexplode,
    sort_array,
    struct,
    when,
)

from duebook.functions.labels import with_labels
from duebook.model import (
    FILE_ID_COLUMNS,
    LABEL_COLUMNS,
    NUMBER_COLUMNS,
    REPORT_COLUMNS,
    RULE_INPUT_COLUMNS,
)
from duebook.operators.audit import with_ledger_match
from duebook.operators.faults import (
    VALIDATED_COLUMNS,
    build_error_struct,
    detect_record_errors,
)
from duebook.operators.lookup import Lookup, attach
from duebook.operators.numbering import number_rows
from duebook.operators.records import (
    get_canonical_names,
    split_records,
    validate_files,
    with_layout,
    parse_numeric_columns,
)
from duebook.session import run_concurrently
from duebook.sizing import cache_metadata, repartition_if_small
from duebook.sources.deliveries import LOAD_ORDER, compute_fingerprints
from duebook.sources.scratch import materialize


def with_record_counts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``registros``, each file's record count, including malformed records."""
    counts = records.groupBy("archivo_id").agg(count("*").alias("registros"))
    return files.join(counts, "archivo_id", "left").fillna(0, ["registros"])


def find_pending_files(
    files: DataFrame, records: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the new, changed and renamed files that a load would process."""
    hashed = files.join(compute_fingerprints(files, records), "archivo_id")
    hashed = with_ledger_match(hashed, ledger, "known")
    hashed = with_ledger_match(
        hashed, ledger, "known_name", ("empresa", "nombre_archivo")
    )
    hashed = with_ledger_match(
        hashed, ledger, "known_content", ("empresa", "hash_archivo")
    )
    reason = when(col("known_name"), "changed").when(col("known_content"), "renamed")
    pending = hashed.where("NOT known")
    return pending.select(
        "archivo_id", *FILE_ID_COLUMNS, reason.otherwise("new").alias("motivo")
    )


def extract_header_fields(files: DataFrame) -> DataFrame:
    """Return each parsed header field, its canonical name and whether it is in the staging schema."""
    exploded_fields = posexplode(arrays_zip("titles", "names")).alias("index", "field")
    fields = with_layout(files).select("archivo_id", exploded_fields)
    return fields.select(
        "archivo_id",
        (col("index") + 1).alias("posicion"),
        col("field.titles").alias("original"),
        col("field.names").alias("canonico"),
        array_contains(get_canonical_names(), col("field.names")).alias("conocida"),
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Compare each file's columns with the staging schema and the company's previous file."""

    def diff_columns(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    load_window = Window.partitionBy("empresa").orderBy(*LOAD_ORDER)
    names = col("names")
    previous_names = lag("names").over(load_window)
    readable_files = with_layout(files).where(names.isNotNull())
    return readable_files.select(
        "archivo_id",
        "empresa",
        lag("archivo_id").over(load_window).alias("anterior_id"),
        diff_columns(names, get_canonical_names()).alias("desconocidas"),
        diff_columns(get_canonical_names(), names).alias("faltantes"),
        diff_columns(names, previous_names).alias("nuevas"),
        diff_columns(previous_names, names).alias("perdidas"),
    )


def unify_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Map the well-formed records of all usable layouts to the report columns, as strings."""
    parsed = _parse_records(with_layout(files), records, REPORT_COLUMNS).where(
        "well_formed"
    )
    return parsed.select("registro_id", "archivo_id", "empresa", *REPORT_COLUMNS)


def parse_record_numbers(files: DataFrame, records: DataFrame) -> DataFrame:
    """Parse each well-formed record's numeric fields as decimals and count the invalid ones."""
    parsed = _parse_records(with_layout(files), records, NUMBER_COLUMNS).where(
        "well_formed"
    )
    return parse_numeric_columns(parsed).select(
        "registro_id", *NUMBER_COLUMNS, "invalidos"
    )


def label_records_leniently(files: DataFrame, records: DataFrame) -> DataFrame:
    """Label raw records, treating invalid numbers as null and flagging those records ``dudoso``."""
    parsed = _parse_records(
        with_layout(files), records, ("numero_contrato", *RULE_INPUT_COLUMNS)
    )
    labelled = with_labels(
        parse_numeric_columns(parsed.where("well_formed"), RULE_INPUT_COLUMNS)
    )
    has_invalid_numbers = (col("invalidos") > 0).alias("dudoso")
    return labelled.select(
        "registro_id",
        "archivo_id",
        "numero_contrato",
        *LABEL_COLUMNS,
        has_invalid_numbers
    )


def with_file_errors(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add each dated file's record count (``registros``) and blocking validation error (``fallo``)."""
    layouts = cache_metadata(with_layout(files))
    parsed = parse_numeric_columns(_parse_records(layouts, records, VALIDATED_COLUMNS))
    validated = validate_files(layouts, parsed).select(*files.columns, "fallo")
    return with_record_counts(validated, records)


def find_record_errors(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per validation error, with the field, its raw value and the record's position.

    Records are parsed once, into a narrow table of ids, contract numbers and errors. Positions and
    duplicate contracts are both derived from that table.
    """
    rows = _parse_records(with_layout(files), records, VALIDATED_COLUMNS).withColumn(
        "faults", detect_record_errors()
    )
    validated = materialize(
        rows.select("archivo_id", "registro_id", "numero_contrato", "faults")
    )
    contract_key = struct("archivo_id", "numero_contrato").alias("contract")
    contract_counts = (
        validated.where(isnotnull("numero_contrato")).groupBy(contract_key).count()
    )
    duplicate_lookup, numbered = run_concurrently(
        records.sparkSession,
        lambda: Lookup(materialize(contract_counts.where("count > 1")), "contract"),
        lambda: number_rows(
            validated, "posicion", ["registro_id"], within=["archivo_id"]
        ),
    )
    duplicate_error = when(
        isnotnull("count"), build_error_struct("duplicate", "numero_contrato")
    )
    return (
        attach(
            numbered.select("*", contract_key),
            duplicate_lookup,
            spread_by=("registro_id",),
        )
        .select("*", inline(array_compact(array_append("faults", duplicate_error))))
        .select("registro_id", "columna", "archivo_id", "posicion", "fallo", "valor")
    )


def _parse_records(
    layouts: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return split_records(
        repartition_if_small(records, "registro_id"), layouts, columns, ["empresa"]
    )
