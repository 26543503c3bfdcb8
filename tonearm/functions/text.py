"""String cleaning, label formatting and parsing of string-encoded lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SYNTAX_PATTERN = r"[\[\]']"
LABEL_SEPARATOR = " - "

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long strings.
_ELEMENT_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_PATTERN = (
    rf"(?s)^ *+\[ *+{_ELEMENT_PATTERN}(?: *+, *+{_ELEMENT_PATTERN})*+ *+\] *+\z"
)
_QUOTED_CONTENT_PATTERN = r"""(?s)(['"])((?:[^'"\\]++|\\.|(?!\1)['"])*+)\1"""
_ESCAPE_PATTERN = r"""\\(['"\\])"""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_list_syntax(text: Column | str) -> Column:
    """Delete every bracket and apostrophe: `['Ana', 'Bo']` gives `Ana, Bo`."""
    return F.regexp_replace(text, LIST_SYNTAX_PATTERN, "")


def replace_separator(text: Column | str) -> Column:
    """Replace all commas with semicolons."""
    return F.replace(text, F.lit(","), F.lit(";"))


def track_label(artists: Column | str, name: Column | str) -> Column:
    """Build the `<artists> - <name>` label used in song requests, or null if either part is null."""
    return F.concat(artists, F.lit(LABEL_SEPARATOR), name)


def normalize_join_key(text: Column | str) -> Column:
    """Build a join key that ignores case, accents, Unicode normalization form and whitespace."""
    return F.collate(F.regexp_replace(text, r"(?U)\s+", ""), "UNICODE_CI_AI")


def decade_start(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return F.floor(year / 10) * 10


def decade_label(year: Column) -> Column:
    """Format the year as a decade label: 1929 becomes `1920s`."""
    return F.concat(decade_start(year).cast("string"), F.lit("s"))


def parse_list_elements(text: Column) -> Column:
    """Parse a list literal such as `["D'Or", 'Sun, Moon']` into its non-empty elements, preserving punctuation.

    Within an element, a backslash escapes a quote or another backslash. Input that is not a well-formed
    list, such as a bare name or a truncated list, returns an empty array.
    """
    elements = F.array_remove(
        F.regexp_extract_all(text, F.lit(_QUOTED_CONTENT_PATTERN), 2), ""
    )
    unescaped = F.transform(
        elements, lambda element: F.regexp_replace(element, _ESCAPE_PATTERN, "$1")
    )
    parsed = F.when(text.contains("\\"), unescaped).otherwise(elements)
    return F.when(text.rlike(_LIST_PATTERN), parsed).otherwise(F.array())
