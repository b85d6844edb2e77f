"""Streaming aggregation of staged rows into a summary by classification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.labels import is_not_yet_due, with_labels
from duebook.model import RULE_INPUT_COLUMNS, SLICE_COLUMNS, Table
from duebook.reports.portfolio import SUMMARY, summary_measures
from duebook.sources.warehouse import Warehouse
from duebook.streaming.sinks import overwrite_each_batch

INPUT_COLUMNS = (*SLICE_COLUMNS, "numero_contrato", *RULE_INPUT_COLUMNS)
RUNNING_SUMMARY = Table("resumen_en_curso", {**SUMMARY.types, "adelantados": "bigint"})


def summarise(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain ``RUNNING_SUMMARY`` from a stream of staged rows.

    There is no watermark, because late rows must still count toward their load date. The state
    stays small without one: three rows per company and day.
    """
    summary_df = (
        with_labels(staged.where(isnotnull("numero_contrato")))
        .groupBy(*SLICE_COLUMNS, "clasificacion")
        .agg(*summary_measures(), count_if(is_not_yet_due()).alias("adelantados"))
    )
    return overwrite_each_batch(summary_df, warehouse, RUNNING_SUMMARY).outputMode(
        "complete"
    )
