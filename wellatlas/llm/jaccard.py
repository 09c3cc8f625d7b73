"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
shingle width forms a single shingle. A null or blank text has no shingles and matches nothing.
Identical texts are deduplicated before the join. Shingle sets that share a signature become
candidate pairs, which are then verified against the actual shingles. Each row is treated as a
separate document, even if its id is null or duplicated.
"""

import math
from fractions import Fraction
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import stage
from wellatlas.llm import shingles
from wellatlas.llm.batches import derive_columns, map_slices
from wellatlas.llm.components import component_roots
from wellatlas.llm.jaccard_index import PARITY_COLUMNS, build_signatures
from wellatlas.llm.tables import (
    MAX_DOC_ID,
    doc_id,
    pack_input_row,
    text_or_empty,
    unpack_input_row,
)
from wellatlas.operators.joins import lookup_join

# Number of size bands between a set's size and the size of the smallest set it can match.
SIZE_BANDS = 8


class JaccardJoin:
    """Index of documents for finding pairs with a Jaccard similarity of at least ``threshold``.

    ``frequent`` holds the document frequencies at which a shingle is indexed only in pairs and
    only in triples, respectively. It affects performance but never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        frequent: tuple[int, int] = (32, 4096),
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        self._docs, self._width = docs, shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)

        def count_shingles(texts: pa.Array) -> dict[str, list[int]]:
            hashes = shingles.shingle_hashes(texts, shingle_words)
            return {
                "n_shingles": [
                    len(shingles.distinct(doc_hashes)) for doc_hashes in hashes
                ]
            }

        input_df = docs.select(doc_id(), _text_digest(), text_or_empty().alias("text"))
        sized_df = input_df.withColumn("n_bytes", F.octet_length("text"))
        self._members = stage(
            derive_columns(sized_df, "text", count_shingles, "n_shingles long")
        )
        total_bytes = self._members.agg(F.sum("n_bytes")).first()[0] or 0

        texts = input_df.drop("doc_id")
        signatures = stage(
            build_signatures(
                texts, total_bytes, shingle_words, self._threshold, frequent
            )
        )
        self._postings = signatures.select(
            "digest", "size", *PARITY_COLUMNS, F.inline("signatures")
        )
        indexed_texts = lookup_join(
            texts, signatures.select("digest"), ["digest"], "left_semi"
        )
        self._texts = stage(indexed_texts.dropDuplicates(["digest"]))

    def membership(self) -> DataFrame:
        """Return the ``doc_id`` and text ``digest`` of each input row."""
        return self._members.select("doc_id", "digest")

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts as digests ``a`` and ``b``.

        The pair count is quadratic in the size of a near-duplicate cluster. :meth:`components`
        avoids computing every pair.
        """
        return self._verified(
            self._candidates(self._postings, self._postings, "digest")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the row's connected component. It is null only if
        every id in the component is null.
        """
        members = self._rooted()
        min_ids = members.groupBy("root").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n")
        )
        joined_df = lookup_join(
            members, min_ids.filter("n > 1").drop("n"), ["root"], "left"
        )
        return joined_df.selectExpr(
            "doc_id", "n_shingles", "nvl(id, doc_id) AS component_id"
        )

    def representatives(self) -> DataFrame:
        """Return the first input row of each component, ordered by id (nulls last), then digest.

        All rows without words are kept. Ties on both id and text are broken by row hash.
        """
        key = F.struct(
            F.coalesce(doc_id(), F.lit(MAX_DOC_ID)).alias("id"), F.col("digest")
        )
        members = (
            self._rooted().filter(F.isnotnull("root")).select("root", key.alias("key"))
        )
        min_keys = members.groupBy("root").agg(
            F.min("key").alias("first"), F.count("*").alias("n")
        )
        duplicate_keys = (
            lookup_join(members, min_keys.filter("n > 1"), ["root"])
            .groupBy("key", F.expr("key = first AS one_stays"))
            .count()
            .filter("count > 1 OR NOT one_stays")
        )
        keyed_df = pack_input_row(self._docs, doc_id(), _text_digest()).select(
            "row", key.alias("key")
        )
        flagged_df = lookup_join(keyed_df, duplicate_keys, ["key"], "left")
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated_df = (
            flagged_df.filter("one_stays").groupBy("key").agg(min_hash_row)
        )
        return unpack_input_row(flagged_df.filter(F.isnull("one_stays"))).unionByName(
            unpack_input_row(deduplicated_df)
        )

    def _rooted(self) -> DataFrame:
        """Return the members with their component's ``root`` digest, or null for blank texts.

        This does not require every similar pair. Comparing each set with its signatures' hubs
        connects a near-duplicate cluster in linear time, and only sets that remain in different
        components are then compared pairwise.
        """
        roots = component_roots(self._verified(self._hub_pairs()))
        extra_edges = stage(self._verified(self._pairs_still_apart(roots)))
        if not extra_edges.isEmpty():
            roots = component_roots(extra_edges.union(roots))
        members = _with_root(self._members, roots)
        return members.withColumn(
            "root", F.when(F.col("n_shingles") > 0, F.col("root"))
        )

    def _hub_pairs(self) -> DataFrame:
        """Pair each set with two hub sets for each of its signatures.

        The hubs are the most typical set (lowest ``missed``) and a pseudo-random set (lowest
        ``digest``).
        """
        posting = F.struct("digest", "missed", "size", *PARITY_COLUMNS)
        hubs_agg = F.array(
            F.min_by(posting, F.struct("missed", "digest")), F.min(posting)
        ).alias("hubs")
        hubs = self._postings.groupBy("signature").agg(
            hubs_agg, F.count("*").alias("n")
        )
        postings_with_hubs = self._postings.select(
            "signature", posting.alias("x")
        ).join(stage(hubs.filter("n > 1")), "signature")
        pairs = postings_with_hubs.withColumn("y", F.explode("hubs")).filter(
            "x.digest != y.digest"
        )
        return pairs.filter(self._may_be_similar()).select(*_ordered_pair()).distinct()

    def _pairs_still_apart(self, roots: DataFrame) -> DataFrame:
        """Return candidate pairs that span different components.

        Each signature's largest component can be left out of the probe side of the join.
        """
        postings = _with_root(self._postings, roots)
        multi_component_signatures = (
            postings.groupBy("signature", "root")
            .count()
            .groupBy("signature")
            .agg(
                F.max_by("root", "count").alias("largest"),
                F.count("*").alias("components"),
            )
            .filter("components > 1")
        )
        unresolved_df = lookup_join(postings, multi_component_signatures, ["signature"])
        return self._candidates(
            unresolved_df.filter("root != largest"), unresolved_df, "root"
        )

    def _candidates(
        self, probe_df: DataFrame, index_df: DataFrame, group_col: str
    ) -> DataFrame:
        """Return candidate pairs that share a signature and differ in ``group_col``.

        A match is skipped if both sets also share the previous signature, which avoids some but
        not all duplicate pairs before the final deduplication. The index is bucketed into narrow
        size bands, and each probe joins only the bands it can match.
        """
        p, q = self._threshold.as_integer_ratio()
        band_width = max(math.log(q / p) / SIZE_BANDS, 0.001)

        def size_band(size_expr: str) -> Column:
            return F.floor(F.log(F.expr(size_expr)) / band_width)

        min_size = f"({p}L * size + {q - 1}) div {q}"
        max_size = f"{p + q}L * (size - missed) div {p} - size"
        x = probe_df.withColumn(
            "band", F.explode(F.sequence(size_band(min_size), size_band(max_size)))
        )
        y = index_df.withColumn("band", size_band("size"))
        already_matched = F.expr("nvl(x.previous = y.previous, false)")
        is_candidate = (
            F.expr(f"x.{group_col} != y.{group_col}")
            & ~already_matched
            & self._may_be_similar()
        )
        joined_df = x.alias("x").join(y.alias("y"), ["signature", "band"])
        return joined_df.filter(is_candidate).select(*_ordered_pair()).distinct()

    def _may_be_similar(self) -> Column:
        """Build the length, positional and parity filters on the overlap of ``x`` and ``y``."""
        p, q = self._threshold.as_integer_ratio()
        total_size = "(bigint(x.size) + y.size)"
        max_overlap = "bigint(least(x.size - x.missed, y.size - y.missed))"
        hamming_distance = " + ".join(
            f"bit_count(x.{name} ^ y.{name})" for name in PARITY_COLUMNS
        )
        return F.expr(
            f"{p + q} * {max_overlap} >= {p} * {total_size} AND {p + q} * ({hamming_distance}) <= {q - p} * {total_size}"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        width, threshold = self._width, self._threshold

        def verify_pairs(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            get_shingles = lru_cache(maxsize=4)(
                lambda text: shingles.shingle_set(text, width)
            )
            is_similar = []
            for set_a, set_b in (
                map(get_shingles, texts) for texts in batch["texts"].to_pylist()
            ):
                overlap = len(set_a & set_b)
                is_similar.append(
                    overlap >= threshold * (len(set_a) + len(set_b) - overlap)
                )
            return {side: batch[side].filter(is_similar) for side in "ab"}

        for side in "ab":
            texts = self._texts.selectExpr(
                f"digest AS {side}", f"binary(text) AS text_{side}"
            )
            pairs = pairs.join(texts, side)
        text_pairs = pairs.select("a", "b", F.array("text_a", "text_b").alias("texts"))
        return map_slices(
            text_pairs, verify_pairs, "a binary, b binary", "texts", slice_size=500
        )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df, roots.withColumnRenamed("node", "digest"), ["digest"], "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "digest"))


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _ordered_pair() -> list[Column]:
    digest_cols = ("x.digest", "y.digest")
    return [F.least(*digest_cols).alias("a"), F.greatest(*digest_cols).alias("b")]
