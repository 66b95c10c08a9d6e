"""Strict parsers for CSV records, JSON objects, dates and prices.

Spark's parsers are permissive: `from_csv` accepts unclosed quotes, `from_json` ignores text after
the first value, and a cast to date accepts `2024-1`. Validation requires strict parsing, so each
function here returns null unless its entire input is well formed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Matches one RFC 4180 field. Possessive quantifiers avoid a regex stack overflow on long fields.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PRICE_PATTERN = r"\A¥?([0-9]{1,9}(?:\.[0-9]{1,2})?)\z"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_csv_fields(line: ColumnOrName, n_fields: int) -> Column:
    """Parse a CSV record into an array of exactly `n_fields` unquoted fields, or return null."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    is_well_formed = terminated.rlike(rf"\A(?:{CSV_FIELD_PATTERN},){{{n_fields}}}\z")
    fields = F.regexp_extract_all(terminated, F.lit(f"({CSV_FIELD_PATTERN}),"), 1)
    return F.when(is_well_formed, F.transform(fields, unquote))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def price_cents(text: ColumnOrName) -> Column:
    """Parse a price such as `12`, `12.5` or `¥12.50` into integer cents."""
    amount = F.regexp_extract(text, PRICE_PATTERN, 1).try_cast("decimal(11, 2)")
    return (amount * 100).cast("long")


def parse_json_fields(text: ColumnOrName, *field_names: str) -> Column:
    """Parse the given top-level fields of a single JSON object into a struct of variants.

    For duplicate keys, the last value is used. To detect trailing content, the text is parsed as
    the first element of an array whose second element holds a checksum of that same text.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]'))
    fields = ", ".join(f"`{name}`: variant" for name in field_names)
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _seal: string>>", STRICT_JSON_OPTIONS
    )
    is_well_formed = (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == checksum)
    return F.when(is_well_formed, F.get(parsed, 0).dropFields("_seal"))


def parse_json_int(field: Column) -> Column:
    """Extract a 32-bit JSON integer (no fraction or exponent); return null for any other value."""
    return F.when(
        F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "int")
    )
