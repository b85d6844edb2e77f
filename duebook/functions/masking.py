"""PII masking. Null and empty values are preserved so that missing data remains visible."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, repeat, right, substring_index, when

MASK = "***"
VISIBLE_SUFFIX_LENGTH = 3


def mask_number(text: Column) -> Column:
    """Mask all but the visible suffix. Values no longer than the suffix are fully masked."""
    length = F.length(text)
    visible_length = when(
        length > VISIBLE_SUFFIX_LENGTH, VISIBLE_SUFFIX_LENGTH
    ).otherwise(0)
    return concat(
        repeat(lit("*"), length - visible_length), right(text, visible_length)
    )


def mask_email(text: Column) -> Column:
    """Mask an email address, keeping only its domain."""
    masked_email = concat(lit(f"{MASK}@"), substring_index(text, "@", -1))
    return when(text.contains("@"), masked_email).otherwise(mask_text(text))


def mask_text(text: Column) -> Column:
    """Replace a value with a fixed mask, which also hides its length."""
    return when(text != "", MASK).otherwise(text)
