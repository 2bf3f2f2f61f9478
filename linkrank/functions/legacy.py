"""The delimited text format of rank state files written by the older system.

A state line is ``node`` + NODE_SEPARATOR + ``rank`` + RANK_SEPARATOR, then each
out-link followed by LINK_SEPARATOR.  Ranks are Java doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the legacy state line format, in line order.
NODE_SEPARATOR = "#&#&SEP#&#&"
RANK_SEPARATOR = "#&#&RSEP#&#&"
LINK_SEPARATOR = "###&&&&&&###"

# A finite decimal number with an optional exponent, as Java prints doubles.
FINITE_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def occurrences(text: Column, token: str) -> Column:
    """Number of non-overlapping occurrences of ``token`` in ``text``."""
    return F.size(F.split(text, _quote(token), -1)) - 1


def _quote(token: str) -> str:
    return "\\Q" + token + "\\E"


def node_part(value: Column) -> Column:
    return F.substring_index(value, NODE_SEPARATOR, 1)


def rank_text(value: Column) -> Column:
    after_node = F.substring_index(value, NODE_SEPARATOR, -1)
    return F.trim(F.substring_index(after_node, RANK_SEPARATOR, 1))


def links_part(value: Column) -> Column:
    """Links after the rank separator, split and with empty pieces dropped."""
    tail = F.substring_index(value, RANK_SEPARATOR, -1)
    return F.filter(F.split(tail, _quote(LINK_SEPARATOR), -1), lambda x: x != F.lit(""))


def is_well_formed(value: Column) -> Column:
    """One node separator, then one rank separator after it, and a finite rank."""
    node_sep = occurrences(value, NODE_SEPARATOR)
    # A node's own name may hold the rank separator.
    rank_sep = occurrences(F.substring_index(value, NODE_SEPARATOR, -1), RANK_SEPARATOR)
    rank = rank_text(value).try_cast("double")
    return (
        value.isNotNull()
        & (node_sep == 1)
        & (rank_sep == 1)
        & rank_text(value).rlike(FINITE_NUMBER_PATTERN)
        & rank.isNotNull()
        & (F.abs(rank) < F.lit(float("inf")))
    )
