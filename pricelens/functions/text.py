"""Name, wear-grade and StatTrak expressions, all native Spark columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five wear grades, in list order; "first grade in list order" rules
# depend on this order.
GRADES = ["Factory New", "Minimal Wear", "Field-Tested", "Well-Worn", "Battle-Scarred"]

# Marker of the StatTrak variant inside item names.
STATTRAK_MARKER = "StatTrak™"

# Prefix of knives and gloves.
STAR_PREFIX = "★ "

# Leading or trailing whitespace of any kind, newlines and Unicode spaces
# included (Spark's trim only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"
_PARENTHESISED_GRADE = r"\((?:" + "|".join(g.replace("-", r"\-") for g in GRADES) + r")\)"


def strip(c: Column) -> Column:
    """Delete leading and trailing whitespace."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def drop_spaces(c: Column) -> Column:
    """Delete every whitespace character (thousands separators, padding, line breaks)."""
    return F.regexp_replace(c, _SPACE_RUN, "")


def squeeze(c: Column) -> Column:
    """Make every whitespace run one space, then strip."""
    return strip(F.regexp_replace(c, _SPACE_RUN, " "))


def has_stattrak(c: Column) -> Column:
    return c.contains(STATTRAK_MARKER)


def drop_stattrak(c: Column) -> Column:
    return F.replace(c, F.lit(STATTRAK_MARKER), F.lit(""))


def drop_grades(c: Column) -> Column:
    """Delete every parenthesised wear grade."""
    return F.regexp_replace(c, _PARENTHESISED_GRADE, "")


def grade_in(c: Column) -> Column:
    """First grade, in list order, that occurs anywhere in the text (case-sensitive)."""
    return F.coalesce(*[F.when(c.contains(g), F.lit(g)) for g in GRADES])


def exact_grade(c: Column) -> Column:
    """A label such as ``(Field-Tested)``: parentheses deleted, kept only on an exact match."""
    bare = F.translate(c, "()", "")
    return F.when(bare.isin(GRADES), bare)


def flag_text(c: Column) -> Column:
    """Spell a three-valued flag the way the historical keys do: True, False or None."""
    return F.when(c.isNull(), F.lit("None")).when(c, F.lit("True")).otherwise(F.lit("False"))


def item_key(name: Column, quality: Column, stattrack: Column) -> Column:
    """MD5 hex of UTF-8 ``name#quality#stattrack``, with None, True and False spellings."""
    return F.md5(F.concat_ws("#", F.coalesce(name, F.lit("None")),
                             F.coalesce(quality, F.lit("None")), flag_text(stattrack)))


def weapon_name(name: Column) -> Column:
    """Item family: the name without one ``★ ``, cut before the first bar and its spaces."""
    without_star = F.array_join(F.split(name, STAR_PREFIX, 2), "")
    return F.get(F.split(without_star, r"\s*\|\s*", 2), 0)


def any_true(*flags: Column) -> Column:
    """True when any flag is true, else False; nulls read as False."""
    return reduce(lambda a, b: a | b, [F.coalesce(f, F.lit(False)) for f in flags])
