"""Parse numeric CSV fields without losing precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.columns import is_finite

# A decimal number with optional sign, fraction and exponent.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# A field containing only a decimal number, optionally space-padded or double-quoted.
_NUMBER_FIELD = rf'\A(?: *+{DECIMAL} *+|"{DECIMAL}")\z'
# An integer with more digits than this overflows 64 bits.
_MAX_ID_DIGITS = 19


def extract_number_text(field: Column) -> Column:
    """Strip padding and quotes from a numeric field, returning null if it is not numeric."""
    return F.when(field.rlike(_NUMBER_FIELD), F.trim(F.replace(field, F.lit('"'))))


def to_finite(col_name: str) -> Column:
    """Cast the string column ``col_name`` to double, returning null unless the result is finite."""
    value = F.col(col_name).try_cast("double")
    return F.when(is_finite(value), value)


def to_id(col_name: str) -> Column:
    """Convert a column of :func:`extract_number_text` output to long, truncating toward zero.

    Returns null on 64-bit overflow. Truncation is done on the string because a double would lose
    precision above 2**53 and a decimal would round 1.999... to 2.
    """
    mantissa = f"substring_index(translate(btrim({col_name}, '+-'), 'E', 'e'), 'e', 1)"
    exponent = f"double(regexp_extract({col_name}, '[eE](.*)'))"
    digits = f"trim(LEADING '0' FROM replace({mantissa}, '.'))"
    scale = f"length(regexp_extract({col_name}, '[.]([0-9]*)'))"
    int_length = f"length({digits}) - {scale} + {exponent}"
    shifted = f"rpad({digits}, int(least(greatest({int_length}, 0), {_MAX_ID_DIGITS + 1})), '0')"
    sign = f"if(startswith({col_name}, '-'), '-0', '0')"
    int_part = f"substring_index({col_name}, '.', 1)"
    return F.expr(
        f"""CASE WHEN contains({col_name}, 'e') OR contains({col_name}, 'E') THEN {sign} || {shifted}
                 WHEN {int_part} IN ('', '+', '-') THEN '0'
                 ELSE {int_part} END"""
    ).try_cast("long")
