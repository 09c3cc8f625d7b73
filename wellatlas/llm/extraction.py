"""Main-text extraction from web pages using per-host consensus voting.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article.
Pages on the same host share templates, so each page votes for the generalised tag-and-class path
of its top-scoring container, and text is extracted using the host's consensus paths. Each page is
parsed only once.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import materialize, stage
from wellatlas.llm.batches import derive_columns
from wellatlas.llm.page_outline import parse_outline
from wellatlas.llm.tables import text_or_empty
from wellatlas.operators.joins import lookup_join

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
OUTLINES_SCHEMA = """blocks array<string>,
    containers array<struct<path: string, score: double, first: int, count: int>>"""


def extract_main_text(
    pages: DataFrame, min_share: float = 0.25, min_votes: int = 2
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its container ``path`` for each row.

    Text blocks are joined with blank lines. A consensus path needs at least ``min_votes`` votes
    and ``min_share`` of its host's votes, so a host may have several templates. Each page uses the
    most-voted consensus path it contains. If it has none, or its host cannot be parsed, it falls
    back to its own top-scoring container.

    Ties between paths are broken lexicographically; ties within a page go to the earlier, inner
    container. Null HTML yields empty text. Ids may be null or duplicated, and every row votes.
    """
    host = F.nullif(
        F.lower(F.regexp_extract(text_or_empty("url"), HOST_PATTERN, 1)), F.lit("")
    )
    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        host.alias("host"),
        text_or_empty("html").alias("html"),
    )
    outlines = stage(derive_columns(input_df, "html", _parse_outlines, OUTLINES_SCHEMA))
    joined_df = lookup_join(
        outlines,
        select_consensus_paths(outlines, min_share, min_votes),
        ["host"],
        "left",
    )

    def find_best_container(path: Column) -> Column:
        return F.get(
            F.filter("containers", lambda container: container.path == path), 0
        )

    consensus_container = F.get(
        F.array_compact(F.transform("winners", find_best_container)), 0
    )
    main_df = joined_df.withColumn(
        "main", F.coalesce(consensus_container, F.col("containers")[0])
    )
    text = F.array_join(F.expr("slice(blocks, main.first + 1, main.count)"), "\n\n")
    return main_df.select("page_id", "url", text.alias("text"), "main.path")


def select_consensus_paths(
    outlines: DataFrame, min_share: float, min_votes: int
) -> DataFrame:
    """Return up to ``1 / min_share`` paths per ``host`` as ``winners``, most-voted first."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")
    top_container = F.col("containers")[0]
    eligible_pages = outlines.filter(F.isnotnull("host") & (top_container.score > 0))
    votes = materialize(
        eligible_pages.groupBy("host", top_container.path.alias("path")).count()
    )
    host_totals = votes.groupBy("host").agg(F.sum("count").alias("turnout"))
    has_enough_votes = F.col("count") >= F.greatest(
        min_share * F.col("turnout"), F.lit(min_votes)
    )
    ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("count"), "path")))
    consensus_paths = lookup_join(votes, host_totals, ["host"]).filter(has_enough_votes)
    return consensus_paths.groupBy("host").agg(ranked_paths.path.alias("winners"))


def _parse_outlines(pages: pa.Array) -> dict[str, list]:
    """Parse each page into its text blocks and its containers, sorted by descending score."""
    outlines = [parse_outline(html) for html in pages.to_pylist()]
    return {
        "blocks": [outline.blocks for outline in outlines],
        "containers": [
            sorted(outline.containers, key=lambda c: -c.score) for outline in outlines
        ],
    }
