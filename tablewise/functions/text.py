"""Text parsing expressions: CSV fields, numeric tokens, strict number checks.

All are built-in Spark expressions (regular expressions, casts and
higher-order array functions), so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field after its leading comma: a double-quoted field (quotes doubled
# inside) or a run of non-comma characters.  The line gets a comma prepended,
# so every match is non-empty and a leading empty field is never skipped.  The
# possessive repeats need no stack, however long a field is.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


def csv_fields(line: Column) -> Column:
    """Split a CSV line into text fields.

    Commas inside double quotes do not split; a quoted field loses its
    enclosing quotes and ``""`` inside becomes ``"``; an empty field is null.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        body = F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(f == "", F.lit(None).cast("string")).when(quoted, body).otherwise(f)

    return F.transform(raw, unquote)


def is_integer_text(s: Column) -> Column:
    """True when ``s`` is an integer literal that fits in 64 bits."""
    return s.rlike(INTEGER_PATTERN) & s.try_cast("bigint").isNotNull()


def is_decimal_text(s: Column) -> Column:
    """True when ``s`` is a finite decimal literal (plain or exponent form; '1e400' overflows)."""
    value = F.trim(s).try_cast("double")
    return s.rlike(DECIMAL_PATTERN) & value.isNotNull() & (F.abs(value) != F.lit(float("inf")))


def whitespace_tokens(line: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(line, F.lit(r"(\S+)"), 1)


def double_text(x: Column) -> Column:
    """Shortest-round-trip decimal text of a double, '.0' kept for whole numbers.

    Spark prints the shortest digits but switches to exponent form from 1e7
    ('1.0000007E7'); up to 1e16 the digits are moved back into plain decimal
    form ('10000007.0'), the usual text for such numbers.  Other values keep
    Spark's text, which reads back to the same double.
    """
    s = x.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E([0-9]+)$"
    sign = F.regexp_extract(s, parts, 1)
    lead = F.regexp_extract(s, parts, 2)
    frac = F.regexp_extract(s, parts, 3)
    exp = F.regexp_extract(s, parts, 4)
    e = F.when(exp != "", exp.cast("int"))
    whole = F.concat(lead, F.rpad(F.substring(frac, 1, e), e, "0"))
    tail = F.when(F.length(frac) > e, F.substring(frac, e + 1, 400)).otherwise(F.lit("0"))
    plain = F.concat(sign, whole, F.lit("."), F.regexp_replace(tail, "^$", "0"))
    return F.when(e.isNotNull() & (e < 16), plain).otherwise(s)


def parse_once(df: DataFrame, keep: list[str], name: str, parsed: Column) -> DataFrame:
    """``keep`` columns plus ``name`` = ``parsed``, evaluated once per row.

    Later filters on values derived from ``name`` would otherwise be rewritten
    by the optimizer into copies of the (costly) parsing expression, one per
    reference.  Emitting the parsed value from a one-element generator stops
    that: a filter cannot be pushed below a generator's own output.
    """
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))
