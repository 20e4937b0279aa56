"""String cleansing: trimming, key normalisation, casing and key surgery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def key_norm(c: Column | str) -> Column:
    """Comparison form of a string key: letter case and trailing spaces are ignored."""
    return F.upper(F.rtrim(_col(c)))


def differs_from_trimmed(c: Column | str) -> Column:
    """True when a value carries leading or trailing spaces; NULL never differs."""
    c = _col(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def sentence_case(c: Column | str) -> Column:
    """Trim, then upper-case the first character and lower-case the rest ('bike RACKS' -> 'Bike racks').

    Unlike ``initcap`` only the first character of the whole value is capitalised.
    NULL stays NULL and an empty value stays empty.
    """
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(t.substr(F.lit(2), F.length(t))))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case; the rest is not trimmed."""
    c = _col(c)
    return F.when(
        F.upper(c).startswith(prefix.upper()), c.substr(F.lit(len(prefix) + 1), F.length(c))
    ).otherwise(c)


def remove_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``; the rest is not trimmed."""
    return F.translate(_col(c), chars, "")


def split_category_id(raw_key: Column | str) -> Column:
    """Category code of a raw product key: the first five characters of the trimmed key, '-' as '_'."""
    return F.translate(F.substring(F.trim(_col(raw_key)), 1, 5), "-", "_")


def split_product_number(raw_key: Column | str) -> Column:
    """Product number of a raw product key: the untrimmed key from character 7 on, then trimmed.

    A leading space therefore shifts the product number by one character, as the source does.
    """
    c = _col(raw_key)
    return F.trim(c.substr(F.lit(7), F.greatest(F.length(c), F.lit(1))))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name, trimmed, joined by one space that stays even when a name is NULL."""
    return F.concat(
        F.coalesce(F.trim(_col(first)), F.lit("")), F.lit(" "), F.coalesce(F.trim(_col(last)), F.lit(""))
    )


def cast_or_default(c: Column | str, dtype: str, default) -> Column:
    """``c`` cast to ``dtype``, or ``default`` when it is NULL or does not parse; negatives stay."""
    return F.coalesce(_col(c).try_cast(dtype), F.lit(default).cast(dtype))
