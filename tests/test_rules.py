"""Tests for labels, PII masking and the team hash. All personal data is synthetic."""

import hashlib

from pyspark.sql.functions import array, col

from duebook.functions.keys import team_hash
from duebook.functions.labels import aging_band, with_labels
from duebook.functions.masking import mask_email, mask_number, mask_text
from duebook.model import NUMBER_TYPE, STAGING
from tests.support import evaluate, create_df


def test_collection_class_labels(spark):
    cases = {
        (0, 0): "EXCLUIDO",
        (0, 50): "EXCLUIDO",
        (None, 50): "EXCLUIDO",
        (100, 0): "PREVENTIVA",
        (100, None): "PREVENTIVA",
        (-1, 0): "PREVENTIVA",
        (100, 0.01): "MORA",
        (100, -1): "MORA",
        (-1, 5): "MORA",
    }
    df = create_df(
        spark,
        STAGING,
        [
            {"monto_por_cobrar": balance, "valor_en_mora": overdue}
            for balance, overdue in cases
        ],
    )
    assert [row.clasificacion for row in with_labels(df).collect()] == list(
        cases.values()
    )


def test_days_past_due_status_labels(spark):
    cases = {
        None: "SIN_DATO",
        -5: "ADELANTADO",
        0: "AL_DIA",
        0.5: "EN_MORA",
        160: "EN_MORA",
    }
    df = create_df(spark, STAGING, [{"dias_impago": days} for days in cases])
    assert [row.estado_dias for row in with_labels(df).collect()] == list(
        cases.values()
    )


def test_aging_band_upper_bounds_are_inclusive(spark):
    cases = {
        None: "sin_dato",
        "0": "al_dia",
        "30": "1_30",
        "30.1": "31_60",
        "91": "mas_90",
    }
    band_expr = aging_band(col("text").cast(NUMBER_TYPE))
    assert evaluate(spark, band_expr, list(cases)) == list(cases.values())


def test_masks_numbers_emails_and_text(spark):
    cases = {
        None: [None, None, None],
        "": ["", "", ""],
        "123": ["***", "***", "***"],
        "😀😀12 ": ["**12 ", "***", "***"],
        "a@b@c.test": ["*******est", "***@c.test", "***"],
    }
    masked_expr = array(
        *(mask(col("text")) for mask in (mask_number, mask_email, mask_text))
    )
    assert evaluate(spark, masked_expr, list(cases)) == list(cases.values())


def test_team_hash_treats_null_names_as_empty_strings(spark):
    teams = [{}, {"vendedor": ""}, {"oficial_credito_solicitud": "Ñ"}]
    hashes = [
        value
        for (value,) in create_df(spark, STAGING, teams).select(team_hash()).collect()
    ]
    assert hashes == [
        hashlib.md5(text.encode()).hexdigest() for text in ("||||", "||||", "|Ñ|||")
    ]
