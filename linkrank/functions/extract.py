"""Title and link extraction from one dump line, as Spark column expressions.

A line is matched with two Java regular expressions (Spark's own regular
expression engine), so ``.`` stops at line terminators (line feed, carriage
return, U+0085, U+2028, U+2029):

* a title is the shortest text between ``<title>`` and ``</title>``
  (case-sensitive tags without attributes); a line's page is its first title;
* a link is every non-overlapping match from ``[[`` to the first ``]]`` after
  it, anywhere in the line, with every ``[[`` and then every ``]]`` removed;
  empty results are dropped, blank ones kept.

Names are never normalised: case, spaces, entities and Unicode form matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the dump format: a title element and a wiki link.
TITLE_PATTERN = r"<title>(.*?)</title>"
LINK_PATTERN = r"\[\[.*?\]\]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_titles(line: Column | str) -> Column:
    """Every title of the line, in line order (``array<string>``)."""
    return F.regexp_extract_all(_col(line), F.lit(TITLE_PATTERN), 1)


def first_title(line: Column | str) -> Column:
    """The page a line describes: its first title, or null when it has none."""
    return F.get(all_titles(line), 0)


def has_title(line: Column | str) -> Column:
    """True when the line carries at least one title ('' counts as a title)."""
    return _col(line).rlike(TITLE_PATTERN)


def line_links(line: Column | str) -> Column:
    """The cleaned, non-empty links of the line, in line order, repeats kept."""
    matches = F.regexp_extract_all(_col(line), F.lit(LINK_PATTERN), 0)
    cleaned = F.transform(matches, lambda m: F.replace(F.replace(m, F.lit("[[")), F.lit("]]")))
    return F.filter(cleaned, lambda x: x != F.lit(""))
