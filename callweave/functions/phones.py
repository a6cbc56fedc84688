"""Normalization of raw phone numbers, which may contain padding, punctuation, DTMF digits or placeholders."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, regexp_substr, when

from callweave.functions.columns import ColumnOrName, as_column

# ASCII control characters 0x00-0x1F and the space.
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_NON_DIGIT = "[^0-9]"
_DIGITS_ONLY = r"\A[0-9]{1,19}\z"


def phone_id(phone: ColumnOrName) -> Column:
    """Parse a phone number's ASCII digits as a bigint; return null if there are none or they overflow."""
    phone = as_column(phone)
    # Failed casts are slow, so null out placeholders and long DTMF sequences before casting.
    digits = regexp_substr(
        regexp_replace(phone, _NON_DIGIT, ""), lit("^0*[0-9]{1,19}$")
    )
    # Fast path: most values contain only digits, and checking that is far cheaper than a regex replace.
    return when(phone.rlike(_DIGITS_ONLY), phone).otherwise(digits).try_cast("bigint")


def trim_phone(phone: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and control characters from a phone number."""
    return btrim(phone, lit(_TRIM_CHARS))
