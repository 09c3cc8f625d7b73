"""Removing lines that repeat, or nearly repeat, an earlier line of the corpus.

A line's tokens are its distinct words in lower case. A line goes if its Jaccard similarity with
any earlier line, removed or not, reaches the threshold. The join is exact (Xiao, Wang, Lin and Yu,
2008): tokens are ordered by rarity, lines must share tokens of their prefixes, length and position
bounds prune those pairs, and the rest are verified on their words. It is all built-in functions.

Documents are ordered by id with nulls last, then by a hash of their text. Rows that agree in both
are one document and get the same result. Lines without words stay, and so do null texts.
"""

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import any_of, stage
from wellatlas.llm.tables import (
    document_key_columns,
    pack_input_row,
    text_or_empty,
    unpack_input_row,
)
from wellatlas.operators.joins import lookup_join

DOCUMENT_KEY = ["doc_order", "text_hash"]
LINE_KEY = [*DOCUMENT_KEY, "line_no"]
DIGEST_COLUMNS = ["digest_a", "digest_b"]

# Each word of 64 parity bits: the token hashes it covers, and the size from which a line has it.
# One word fills up in a long line, which would then look close to any other of its length.
PARITY_SPECS = {
    "parity": (None, 0),
    "lower_half": ("h < 0", 64),
    "first_quarter": (f"h < {-(2**62)}", 160),
    "last_quarter": (f"h >= {2**62}", 160),
}
FILTER_COLUMNS = ["doc_order", "id", "size", *PARITY_SPECS]

# Tokens are counted in a table of hashed counters: one per so many bytes of text, within limits.
# Any order of tokens gives the same result, so shared counters only cost candidates.
BYTES_PER_COUNTER = 1024
MIN_COUNTERS, MAX_COUNTERS = 1 << 12, 1 << 25
COUNTERS_PER_PAGE = 1 << 12

# Long lines share a rare token by chance. So their prefixes are extended by one token per so many,
# and as many more tokens must match.
TOKENS_PER_EXTRA_MATCH = 48

# A mark is made of so many tokens. Any two are often frequent words, which unrelated lines share.
TOKENS_PER_MINHASH = 3

# A line is first tried against the closest of so many before it, in chains of about this length.
NEIGHBOURS, CHAIN_LINES = 4, 256

# A token is crowded if more likely near copies than this have it in their prefixes.
HOT_TOKEN_THRESHOLD = 64


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows with their later matching lines cut from ``text``, and ``n_removed_lines``."""
    rows = pack_input_row(docs, *document_key_columns(), F.col("text").cast("string"))
    gone = _group_by_document(find_duplicate_lines(docs, threshold), F.col("line_no"))
    places = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "lines")
    rest = F.array_join(F.transform(places, lambda no: F.col("all")[no]), "\n")
    joined = lookup_join(rows, gone, DOCUMENT_KEY, "left")
    cut = joined.withColumn(
        "all", _optimizer_barrier(F.when(F.isnotnull("lines"), F.split("text", "\n")))
    )
    count = F.zeroifnull(F.array_size("lines")).cast("long")
    return unpack_input_row(
        cut, {"text": F.coalesce(rest, "text"), "n_removed_lines": count}
    )


def find_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The ``doc_order``, ``text_hash`` and ``line_no`` (from 0) of the lines to remove."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    share = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(*document_key_columns(), text_or_empty().alias("text"))
    hashed = _hash_lines(texts).persist(StorageLevel.DISK_ONLY)
    try:
        lines = stage(_summarize_lines(hashed, share))
    finally:
        hashed.unpersist(blocking=True)

    copies = stage(_find_exact_duplicates(lines))
    originals = lookup_join(lines, copies.select("id"), ["id"], "left_anti")

    neighbours = stage(_neighbour_pairs(originals, share))
    crowds = stage(_find_hot_tokens(originals, neighbours))
    members = stage(lookup_join(_postings(originals), crowds, ["token"], "left_semi"))
    likely = stage(neighbours.union(_hub_pairs(members, neighbours, share)).distinct())
    settled = stage(
        _verify_pairs(likely, _fetch_line_contents(likely, lines, texts), share)
    )

    postings = _postings_by_size_bucket(_with_settled_flag(originals, settled), share)
    sparse = lookup_join(postings, crowds, ["token"], "left_anti")
    pairs = stage(_candidates(sparse, _with_settled_flag(members, settled), share))
    others = _find_matched_lines(
        pairs, _fetch_line_contents(pairs, lines, texts), share
    )
    return (
        copies.filter("later")
        .select(*LINE_KEY)
        .union(settled.union(others).select(*LINE_KEY))
    )


def _split_tokens(line: Column) -> Column:
    """A line's words, and perhaps empty strings. Splitting at spaces is by far the cheapest way."""
    raw = line.cast("binary")
    irregular = any_of(F.contains(raw, F.lit(space.encode())) for space in "\t\v\f\r")
    spaced = F.when(irregular, F.translate(line, "\t\v\f\r", "    ")).otherwise(line)
    return F.split(F.lower(spaced), " ")


def _optimizer_barrier(value: Column) -> Column:
    """The value behind a generator, so that the optimizer neither repeats nor merges its step."""
    return F.explode(F.array(value))


def _group_by_document(lines: DataFrame, entry: Column) -> DataFrame:
    return lines.groupBy(*DOCUMENT_KEY).agg(F.collect_set(entry).alias("lines"))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Each line's place, digest, length in ``bytes`` and the ``hashes`` of its tokens."""
    digest = [
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
    hashed = F.transform(_split_tokens(F.col("line")), lambda word: F.xxhash64(word))
    hashes = F.array_remove(F.array_distinct(hashed), F.xxhash64(F.lit("")))
    return (
        texts.select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter("line != ''")
        .select(
            *LINE_KEY,
            *digest,
            F.octet_length("line").alias("bytes"),
            hashes.alias("hashes"),
        )
    )


def _frequency_levels(hashed: DataFrame, counters: int) -> Column:
    """An array with each counter's number of tokens in the corpus, in half octaves."""
    counted = hashed.selectExpr("explode(hashes) AS h").selectExpr(
        f"h & {counters - 1} AS id"
    )
    levels = (
        counted.union(hashed.sparkSession.range(counters))
        .groupBy("id")
        .agg(F.expr("tinyint(2 * log2(count(*))) AS level"))
    )
    in_order = "sort_array(collect_list(shiftleft(id, 7) | level))"
    pages = levels.groupBy(F.expr(f"id div {COUNTERS_PER_PAGE} AS page")).agg(
        F.expr(f"transform({in_order}, entry -> tinyint(entry & 127)) AS levels")
    )
    table = F.expr("flatten(sort_array(collect_list(struct(page, levels))).levels)")
    return pages.agg(table).scalar()


def _parity_sql(covered: str | None, least_size: int) -> str:
    """SQL for a word in which each ``covered`` hash flips one bit. Smaller lines get null."""
    bits = ", ".join(f"shiftleft(1L, {no})" for no in range(64))
    hashes = f"filter(hashes, h -> {covered})" if covered else "hashes"
    word = f"aggregate({hashes}, 0L, (word, h) -> word ^ array({bits})[h & 63])"
    return f"if(size(hashes) >= {least_size}, {word}, null)"


def _minhash_sql(extreme: str) -> str:
    """SQL for a hash of the few ``hashes`` that the function ``extreme`` picks one by one."""
    rests = ["hashes"]
    while len(rests) < TOKENS_PER_MINHASH:
        rests.append(f"array_remove({rests[-1]}, {extreme}({rests[-1]}))")
    return f"hash({', '.join(f'{extreme}({rest})' for rest in rests)})"


def _summarize_lines(hashed: DataFrame, share: Fraction) -> DataFrame:
    """Per line with a word: its place, a unique ``id``, and all that the filters need of it.

    Two lines' parity bits differ at no more places than they have unshared tokens. Near
    copies probably agree in one of their ``marks``, which are made of extreme token hashes.
    """
    total_bytes = hashed.agg(F.sum("bytes")).first()[0] or 0
    wanted = min(max(total_bytes / BYTES_PER_COUNTER, MIN_COUNTERS), MAX_COUNTERS)
    counters = 1 << math.ceil(math.log2(wanted))
    p, q = share.as_integer_ratio()

    level = f"bigint(nvl(levels[h & {counters - 1}], 0Y))"
    rank = f"h -> shiftleft({level}, 32) | shiftrightunsigned(h, 33)"
    length = f"{q - p}L * size(hashes) div {q} + size(hashes) div {TOKENS_PER_EXTRA_MATCH} + 1"
    # The levels are used in one place only, so they are read there and never copied into a row.
    return (
        hashed.filter("size(hashes) > 0")
        .withColumn("levels", _frequency_levels(hashed, counters))
        .selectExpr(
            *LINE_KEY,
            *DIGEST_COLUMNS,
            "size(hashes) AS size",
            f"slice(sort_array(transform(hashes, {rank})), 1, int({length})) AS prefix",
            *(f"{_parity_sql(*word)} AS {name}" for name, word in PARITY_SPECS.items()),
            f"array({_minhash_sql('array_min')}, ~{_minhash_sql('array_max')}) AS marks",
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """All but the first of equal lines. Those in a repeat of its own row are not ``later``."""
    counts = lines.groupBy(DIGEST_COLUMNS[0]).count().filter("count > 1").drop("count")
    repeated = lookup_join(
        lines.select("id", *LINE_KEY, *DIGEST_COLUMNS),
        counts,
        DIGEST_COLUMNS[:1],
        "left_semi",
    )
    turn = F.struct(F.struct(*LINE_KEY).alias("place"), "id")
    firsts = repeated.groupBy(*DIGEST_COLUMNS).agg(F.min(turn).alias("first"))
    others = lookup_join(repeated, firsts, DIGEST_COLUMNS).filter("id != first.id")
    return others.select(
        "id", *LINE_KEY, (turn.place > F.col("first.place")).alias("later")
    )


def _distance_lower_bound() -> Column:
    """A lower bound on the unshared tokens of ``x`` and ``y``, from all parity words both have."""
    whole, lower, first, last = (f"x.{name} ^ y.{name}" for name in PARITY_SPECS)
    upper = f"{whole} ^ {lower}"
    splits = [
        [first, f"{first} ^ {lower}", f"{last} ^ {upper}", last],
        [lower, upper],
        [whole],
    ]
    sums = (" + ".join(f"bit_count({part})" for part in parts) for parts in splits)
    return F.coalesce(*map(F.expr, sums))


def _passes_bounds(share: Fraction) -> Column:
    """The length and parity bounds for lines ``x`` and ``y``."""
    p, q = share.as_integer_ratio()
    lengths = F.expr(f"{q}L * least(x.size, y.size) >= {p}L * greatest(x.size, y.size)")
    allowed = F.expr(f"{q - p}L * (x.size + y.size)")
    return lengths & (_distance_lower_bound().cast("long") * (q + p) <= allowed)


def _filter_candidate_pairs(tried: DataFrame, share: Fraction) -> DataFrame:
    """Each line ``x`` as ``a`` with those of its ``partners`` that pass the bounds as ``b``."""
    close = tried.select("x", F.explode("partners").alias("y")).filter(
        _passes_bounds(share)
    )
    earlier = close.filter(
        "y.doc_order < x.doc_order OR y.doc_order = x.doc_order AND y.id < x.id"
    )
    return earlier.select(
        F.expr("x.id AS a"),
        F.expr("y.id AS b"),
        _distance_lower_bound().alias("distance"),
    )


def _neighbour_pairs(lines: DataFrame, share: Fraction) -> DataFrame:
    """Each line with the closest of the few before it that have the same mark.

    This pairs off much of a group of near copies in linear work, and shows where the large groups
    are. Whatever it misses, the join finds. A frequent mark's lines are dealt into short chains.
    """
    marked = lines.select(*FILTER_COLUMNS, F.explode("marks").alias("mark"))
    popular = marked.groupBy("mark").count().filter("count > 2")
    chain = F.pmod(F.xxhash64("mark", "id"), F.ceil(F.col("count") / CHAIN_LINES))
    members = lookup_join(marked, popular, ["mark"]).withColumn("chain", chain)
    in_order = Window.partitionBy("mark", "chain").orderBy("doc_order", "id")
    line = F.struct(*FILTER_COLUMNS)
    before = F.array(
        *(F.lag(line, steps).over(in_order) for steps in range(1, NEIGHBOURS + 1))
    )
    plausible = _filter_candidate_pairs(
        members.select(line.alias("x"), before.alias("partners")), share
    )
    closest = F.min_by("b", "distance").alias("b")
    return plausible.groupBy("a").agg(closest, F.min("distance").alias("distance"))


def _find_hot_tokens(lines: DataFrame, neighbours: DataFrame) -> DataFrame:
    paired = lookup_join(lines, neighbours.selectExpr("a AS id"), ["id"], "left_semi")
    counts = paired.select(F.explode("prefix").alias("token")).groupBy("token").count()
    return counts.filter(F.col("count") > HOT_TOKEN_THRESHOLD).select("token")


def _postings(lines: DataFrame) -> DataFrame:
    tokens = F.posexplode("prefix").alias("position", "token")
    return lines.select("*", tokens).drop(
        "text_hash", "line_no", *DIGEST_COLUMNS, "prefix", "marks"
    )


def _is_posting_needed(partner_size: str, share: Fraction) -> Column:
    """Whether a match with a line of at least ``partner_size`` tokens may need this posting."""
    p, q = share.as_integer_ratio()
    reachable = f"size - position + size div {TOKENS_PER_EXTRA_MATCH}"
    return F.expr(
        f"{p + q}L * ({reachable}) >= {p}L * (size + greatest(size, {partner_size}))"
    )


def _postings_by_size_bucket(lines: DataFrame, share: Fraction) -> DataFrame:
    """Each line's postings in its own ``octave`` of sizes, and in higher ones that may match it.

    With the octave in the join's key, lines of very different lengths never meet. A pair meets
    in the octave of its larger line, as the smaller one needs far fewer tokens there.
    """
    p, q = share.as_integer_ratio()
    most = f"least(try_divide({q}L * size, {p}), {2**30})"
    # The half keeps the logarithm of a power of two from being rounded down.
    octaves = f"sequence(int(log2(size + 0.5D)), int(log2({most} + 0.5D)))"
    postings = _postings(lines.selectExpr("*", f"explode({octaves}) AS octave"))
    least = "shiftleft(1L, octave)"
    return postings.filter(
        F.expr(f"size >= {least}") | _is_posting_needed(least, share)
    )


def _with_settled_flag(lines: DataFrame, settled: DataFrame) -> DataFrame:
    flags = settled.select("id", F.lit(True).alias("settled"))
    return lookup_join(lines, flags, ["id"], "left").fillna(False, ["settled"])


def _hub_pairs(members: DataFrame, neighbours: DataFrame, share: Fraction) -> DataFrame:
    """Each line that has a crowded token with that token's few hubs: early and central lines.

    A steady share of any group loses its marks to edits or has only distant neighbours, and the
    join would pair each of those with the whole group. Lines that lie close to a neighbour are
    near the group's centre, so the hubs are the earliest lines of each half octave of that gap.
    """
    ends = neighbours.select(F.explode(F.array("a", "b")).alias("id"), "distance")
    gaps = ends.groupBy("id").agg(F.expr("int(2 * log2(1 + min(distance))) AS gap"))
    line = F.struct(*FILTER_COLUMNS)
    hubs = (
        lookup_join(members, gaps, ["id"])
        .groupBy("token", "gap")
        .agg(F.min(line).alias("hub"))
    )
    partners = hubs.groupBy("token").agg(F.collect_list("hub").alias("partners"))
    return _filter_candidate_pairs(
        lookup_join(members, partners, ["token"]).withColumn("x", line), share
    )


def _candidates(sparse: DataFrame, crowded: DataFrame, share: Fraction) -> DataFrame:
    """All pairs that pass the filters on enough tokens, crowded or not."""
    # Both sides of the join are picked out after the shuffle, so that they read the same files.
    dealt = sparse.selectExpr("*", "shiftleft(token, 5) | octave AS key").repartition(
        "key"
    )
    least = "shiftleft(1L, int(key & 31))"
    sides = F.expr(f"size >= {least}"), _is_posting_needed(least, share)
    probes, index = (
        dealt.withColumn("picked", _optimizer_barrier(side)).filter("picked")
        for side in sides
    )
    in_sparse = _matches(probes, index, share)

    # A crowd's settled lines are indexed under the token's complement, which only open lines probe.
    keys = F.expr("explode(if(settled, array(token), array(token, ~token))) AS key")
    key = F.expr("if(settled, ~token, token) AS key")
    index = crowded.filter(_is_posting_needed("size", share)).select("*", key)
    in_crowds = _matches(crowded.select("*", keys), index, share)

    pairs = in_sparse.union(in_crowds).groupBy("a", "b", "later", "distance")
    return (
        pairs.agg(F.expr("count(*) >= max(needed) AS enough"))
        .filter("enough")
        .drop("enough")
    )


def _matches(probes: DataFrame, index: DataFrame, share: Fraction) -> DataFrame:
    """A row per key that a pair within the bounds shares, unless its ``later`` line is ``settled``.

    ``x`` is the larger line. ``later`` is null where the documents' ids do not tell which it is.
    """
    p, q = share.as_integer_ratio()
    extra = f"size div {TOKENS_PER_EXTRA_MATCH}"
    reachable = f"least(x.size - x.position, y.size - y.position) + y.{extra}"
    x_is_later = F.expr("nullif(x.doc_order, y.doc_order) > y.doc_order")

    def of_later(name: str) -> Column:
        return F.when(x_is_later, F.col(f"x.{name}")).when(
            ~x_is_later, F.col(f"y.{name}")
        )

    # Most pairs fail on length, so that comes first, as one test: neither difference is negative.
    matches = (
        probes.alias("x")
        .join(index.alias("y"), "key")
        .filter(
            F.expr(f"((x.size - y.size) | ({q}L * y.size - {p}L * x.size)) >= 0")
            & F.expr("x.size > y.size OR x.id > y.id")
            & _passes_bounds(share)
            & F.expr(f"{p + q}L * ({reachable}) >= {p}L * (x.size + y.size)")
            & ~F.coalesce(of_later("settled"), F.expr("x.settled AND y.settled"))
        )
    )
    needed = f"least(y.{extra} + 1, {p}L * y.size div {q}) AS needed"
    pair = [F.expr("x.id AS a"), F.expr("y.id AS b"), of_later("id").alias("later")]
    return matches.select(
        *pair, _distance_lower_bound().alias("distance"), F.expr(needed)
    )


def _find_matched_lines(
    pairs: DataFrame, contents: DataFrame, share: Fraction
) -> DataFrame:
    """One match removes a line, so its other pairs are verified only if its closest one fails."""
    best = F.min(F.struct("distance", "a", "b")).alias("best")
    closest = stage(pairs.groupBy("later").agg(best, F.count("*").alias("n")))
    found = stage(_verify_pairs(closest.select("best.*"), contents, share))
    undecided = closest.filter("n > 1").join(
        found.selectExpr("id AS later"), "later", "left_anti"
    )
    rest = lookup_join(
        pairs, undecided.select("later"), ["later"], "left_semi", nulls_match=True
    )
    return found.union(_verify_pairs(rest, contents, share))


def _fetch_line_contents(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """The ``id``, ``turn``, ``line`` and ``size`` of the lines that are in a pair."""
    involved = pairs.selectExpr("a AS id").union(pairs.select("b")).distinct()
    wanted = lookup_join(
        lines.select("id", "size", *LINE_KEY), involved, ["id"], "left_semi"
    )
    entry = "struct(l.id, l.size, l.line_no, all[l.line_no] AS line)"
    return stage(
        lookup_join(
            texts,
            _group_by_document(wanted, F.struct("id", "size", "line_no")),
            DOCUMENT_KEY,
        )
        .select(
            *DOCUMENT_KEY,
            "lines",
            _optimizer_barrier(F.split("text", "\n")).alias("all"),
        )
        .selectExpr(*DOCUMENT_KEY, f"inline(transform(lines, l -> {entry}))")
        .select(
            "id",
            F.struct(*LINE_KEY, "id").alias("turn"),
            "line",
            F.col("size").cast("long"),
        )
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, contents: DataFrame, share: Fraction) -> DataFrame:
    """The place and ``id`` of the later line of each pair whose words really are similar."""
    for side in "ab":
        own = contents.toDF(side, f"turn_{side}", f"line_{side}", f"size_{side}")
        pairs = pairs.join(own, side)
    p, q = share.as_integer_ratio()
    both = pairs.select(
        "*", _optimizer_barrier(F.concat_ws(" ", "line_a", "line_b")).alias("line")
    )
    similar = (p + q) * _count_distinct_words("line") <= q * (
        F.col("size_a") + F.col("size_b")
    )
    later = F.greatest("turn_a", "turn_b").alias("later")
    return both.filter(similar).select(later).select("later.*").distinct()


def _count_distinct_words(line: str) -> Column:
    return F.size(
        F.array_remove(F.array_distinct(_split_tokens(F.col(line))), "")
    ).cast("long")
