"""Uncased text normalisation and word splitting for BERT-style vocabularies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    java_method,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from twofold.functions.columns import column

# The replacement character, and control and format characters other than tab and line endings.
_INVISIBLE = r"[�\p{Cc}\p{Cf}&&[^\t\n\r]]"
_NONSPACING_MARK = r"\p{Mn}"
_SPACE = r"\p{IsWhite_Space}"
# Characters that form single-character tokens: punctuation, ASCII symbols and the CJK ideograph blocks.
_STANDALONE = r"\p{P}\p{Punct}㐀-䶿一-鿿豈-﫿\x{20000}-\x{323AF}"
# Runs of ASCII letters come first in the pattern because they match without Unicode lookups.
_WORD = rf"(?:[a-z0-9]++|[^{_SPACE}{_STANDALONE}])++|[^{_SPACE}]"
_PRINTABLE_ASCII = r"\A[ -~]*+\z"


def normalize(text: str | Column) -> Column:
    """Remove invisible characters, lowercase and strip accents. Null becomes an empty string."""
    raw = coalesce(column(text), lit(""))
    cleaned = regexp_replace(raw, _INVISIBLE, "")
    unaccented = regexp_replace(_decompose(_lower(cleaned)), _NONSPACING_MARK, "")
    return when(raw.rlike(_PRINTABLE_ASCII), _lower(raw)).otherwise(unaccented)


def words(text: str | Column) -> Column:
    """Normalise the text and split it into words, punctuation marks and CJK ideographs, in order."""
    return regexp_extract_all(normalize(text), lit(_WORD), 0)


def _lower(text: Column) -> Column:
    """Lowercase the text. Unlike ``F.lower``, this does not depend on the executors' default locale."""
    return java_method(
        lit("org.apache.commons.lang3.StringUtils"), lit("toRootLowerCase"), text
    )


def _decompose(text: Column) -> Column:
    """Apply canonical decomposition (NFD). Spark SQL has no function for it, but Spark ships with ICU."""
    return java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
