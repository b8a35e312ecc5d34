"""Column expressions for cleaning merchant names and email bodies, parsing CSV lines and tokenizing search text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns removed from an upper-cased merchant name, in order: store and terminal numbers,
# a trailing region code, and everything but letters and spaces.
_MERCHANT_NOISE_PATTERNS = (r"[0-9]{4,}", r"(?U)\s[A-Z]{2}\z", r"[^A-Z ]+")

# Opening (without the leading "<") and closing patterns for comments, scripts and styles.
_NON_RENDERED_HTML_DELIMITERS = (
    ("!--", "-->"),
    (r"script\b", r"</script\s*+>"),
    (r"style\b", r"</style\s*+>"),
)

# HTML entities to decode. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&nbsp;", " "),
    ("&#39;", "'"),
    ("&amp;", "&"),
)

# A CSV field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear-time and prevent stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def clean_merchant(merchant: Column) -> Column:
    """Reduce a merchant to upper-case words: ``Corner Pizza #1234 Lakeside, ON`` is ``CORNER PIZZA LAKESIDE``."""
    name = F.upper(null_to_empty(merchant))
    for pattern in _MERCHANT_NOISE_PATTERNS:
        name = F.regexp_replace(name, pattern, "")
    return F.trim(F.regexp_replace(name, " {2,}", " "))


def is_markup(body: Column) -> Column:
    """Check whether the first non-whitespace character of an email body is ``<``."""
    return body.rlike(r"(?U)\A\s*+<")


def strip_markup(body: Column) -> Column:
    """Extract visible text from HTML by removing comments, scripts, styles and tags and decoding common entities.

    Runs in linear time even with unclosed tags. Opening delimiters after the last closing delimiter of their type would
    each scan the rest of the body without a match, so they are first masked with ``~m``. Tildes are escaped as ``~t``.
    """
    text = F.replace(body, F.lit("~"), F.lit("~t"))
    for opening, closing in _NON_RENDERED_HTML_DELIMITERS:
        text = F.regexp_replace(text, rf"(?is)\A.*{closing}|<(?={opening})", "$0~m")
    non_rendered_pattern = "|".join(
        f"{opening}.*?{closing}" for opening, closing in _NON_RENDERED_HTML_DELIMITERS
    )
    text = F.regexp_replace(
        F.regexp_replace(text, f"(?is)<(?:{non_rendered_pattern})", ""),
        "<[^>]*+>|(<[^>]*+)",
        "$1",
    )
    text = F.replace(F.replace(text, F.lit("~m"), F.lit("")), F.lit("~t"), F.lit("~"))
    for entity, character in _HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def is_csv_record(line: Column, num_fields: int) -> Column:
    """Check whether the line consists of exactly ``num_fields`` well-formed, comma-separated fields."""
    return line.rlike(r"\A" + ",".join([_CSV_FIELD_PATTERN] * num_fields) + r"\z")


def split_csv_record(line: Column) -> Column:
    """Split a well-formed CSV line into fields, preserving their quotes.

    ``from_csv`` is not used because it repairs stray quotes and treats a leading ``#`` as a comment.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def tokens(text: Column) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens, keeping duplicates. Null yields an empty array."""
    ascii_text = F.lower(F.regexp_replace(null_to_empty(text), r"[^\x00-\x7F]+", " "))
    return F.regexp_extract_all(ascii_text, F.lit("[a-z0-9]+"), 0)
