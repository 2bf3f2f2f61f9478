"""Pages that run over several lines of a dump file, joined into one line each.

The ranking jobs take one page per line.  Where a page's text was delivered
over several lines, only the first one carries the title and the links of the
others would be lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.extract import has_title
from linkrank.operators.order import running
from linkrank.session import cut_lineage

# A line that opens a title element, in any letter case, starts a page.
PAGE_START = "(?i)<title"
FILE = ["dump_name", "file_name"]


def join_split_pages(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join each page's lines, and return the pages and the lines that belong to none.

    ``lines`` holds ``line_id, dump_name, file_name, line_no, value``, one row
    per ``line_id`` and no null values.  Pages have the same columns, those of
    their first line, with ``lines`` (how many were joined) and the texts in
    order, one space between them, as ``value``.  Lines before a file's first
    page and pages without a readable title come back as they were, with a
    ``reason``.

    Only lines that continue a page look up where it starts; the numbering
    moves line numbers and ids, never text.  Pages and other lines come out of
    one stored grouping, in which a line before the first page stands alone.
    """
    starts = F.col("value").rlike(PAGE_START)
    keys = lines.select(*FILE, "line_no", "line_id", F.when(starts, F.col("line_id")).alias("start"))
    continued = running(keys, ["line_no", "line_id"], FILE, lasts={"page": "start"}).where("start is null")
    later = lines.where(~starts).join(continued.select("line_id", "page"), "line_id").withColumns(
        {"early": F.col("page").isNull(), "page": F.coalesce("page", "line_id")}
    )
    whole = lines.where(starts).withColumns({"early": F.lit(False), "page": F.col("line_id")}).unionByName(later)
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line_id", "value"))).alias("parts")
    joined = whole.where("page is not null").groupBy("page", "early", *FILE).agg(parts)
    # Joined again when read, so that no text is stored twice.
    value = F.array_join(F.transform("parts", lambda part: part["value"]), " ")
    joined = cut_lineage(joined.withColumn("titled", has_title(value)))
    pages = joined.where("titled").select(
        F.col("page").alias("line_id"), *FILE, F.col("parts")[0]["line_no"].alias("line_no"),
        F.size("parts").cast("long").alias("lines"), value.alias("value"),
    )
    reason = F.when(F.col("early"), "before the first page").otherwise("page without a title").alias("reason")
    rest = joined.where("not titled").select(*FILE, F.explode("parts").alias("part"), reason)
    return pages, rest.select("part.line_id", *FILE, "part.line_no", "part.value", "reason")
