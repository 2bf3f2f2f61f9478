"""Column expressions used by the operators."""

from linkrank.functions.extract import all_titles, first_title, has_title, line_links
from linkrank.functions.legacy import LINK_SEPARATOR, NODE_SEPARATOR, RANK_SEPARATOR

__all__ = [
    "all_titles",
    "first_title",
    "has_title",
    "line_links",
    "LINK_SEPARATOR",
    "NODE_SEPARATOR",
    "RANK_SEPARATOR",
]
