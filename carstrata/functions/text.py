"""Column expressions for checking and normalizing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains any non-space character."""
    return F.ltrim(text) != ""


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name."""
    return F.lower(F.trim(name))


def normalize_name_nfc(name: Column | str) -> Column:
    """Trim, NFC-normalize and lowercase a non-null name, using the ICU library bundled with Spark."""
    return F.lower(
        F.java_method(
            F.lit("com.ibm.icu.text.Normalizer"),
            F.lit("compose"),
            F.trim(name),
            F.lit(False),
        )
    )
