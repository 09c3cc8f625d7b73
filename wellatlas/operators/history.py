"""Upserts and version history (SCD Type 2). Key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import column, materialize, materialize_and_measure, quoted
from wellatlas.operators.joins import join_on_keys, lookup_join
from wellatlas.operators.skew import find_hot_keys, key_hash, hot_key_candidate_rows
from wellatlas.session import broadcast_limit, task_row_limit

TIME_BUCKET_SECONDS = 60


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all target rows of each matching key with its source row, and insert new keys.

    ``source`` must have one row per key. ``outcome`` marks each row as ``kept``, ``updated`` or
    ``inserted``. If the source's measured size is within the broadcast limit, its keys are
    broadcast to avoid shuffling the target. Otherwise the target's hot keys go through a skew-safe
    join, and the remaining rows are merged in a single shuffle.
    """
    source, _, size_bytes = materialize_and_measure(source)
    if size_bytes <= broadcast_limit(target.sparkSession):
        source_keys = F.broadcast(source.select(*keys))
        return _upsert_by_join(target, source, keys, source_keys, join_on_keys)
    if target.isEmpty():
        return target.unionByName(source).withColumn("outcome", F.lit("inserted"))
    hot_keys = find_hot_keys(hot_key_candidate_rows(target, keys), keys)
    if hot_keys is None:
        return _upsert_by_shuffle(target, source, keys)
    (hot_target, target), (hot_source, source) = hot_keys.split(target), hot_keys.split(
        source
    )
    hot_merged = _upsert_by_join(
        hot_target, hot_source, keys, hot_source.select(*keys), lookup_join
    )
    return hot_merged.unionByName(_upsert_by_shuffle(target, source, keys))


def _upsert_by_join(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    source_keys: DataFrame,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    unchanged = join_fn(target, source_keys, keys, "left_anti", nulls_match=True)
    matched_keys = join_fn(
        target.select(*keys), source_keys, keys, "left_semi", nulls_match=True
    )
    updated_keys = matched_keys.distinct().withColumn("outcome", F.lit("updated"))
    upserted = join_on_keys(source, updated_keys, keys, "left", nulls_match=True)
    upserted = upserted.fillna("inserted", ["outcome"])
    return unchanged.withColumn("outcome", F.lit("kept")).unionByName(upserted)


def _upsert_by_shuffle(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    old = target.withColumn("_new", F.lit(False))
    new = source.withColumn("_new", F.lit(True))
    # Hashes do not compress, so add the hash column after the shuffle.
    combined = old.unionByName(new).repartition(*keys)
    # With the hash as the leading sort key, most comparisons only need to check one number.
    window = Window.partitionBy("_hash", *keys).orderBy(F.desc("_new"))
    is_new = F.col("_new")
    outcome = (
        F.when(is_new & F.lead("_new").over(window).isNotNull(), "updated")
        .when(is_new, "inserted")
        .when(~F.first("_new").over(window), "kept")
    )
    labeled = combined.withColumn("_hash", key_hash(combined, keys)).withColumn(
        "outcome", outcome
    )
    return labeled.filter(F.isnotnull("outcome")).drop("_new", "_hash")


def build_version_history(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one numbered version per run of equal values for a key, with its validity period.

    ``df`` must have one row per key and timestamp. Hot keys are split into one-minute buckets,
    which are versioned separately and then linked using only per-bucket summaries.
    """
    observations, row_count, _ = materialize_and_measure(
        df.select(
            F.struct(*map(quoted, keys)).alias("key"),
            key_hash(df, keys).alias("hash"),
            column(time_col).alias("valid_from"),
            column(value_col).alias("value"),
        )
    )
    hot_keys = (
        find_hot_keys(observations, ["hash"])
        if row_count > task_row_limit(df.sparkSession)
        else None
    )
    if hot_keys is None:
        versions = _versions_by_window(observations, ["hash", "key"])
    else:
        hot_df, non_hot_df = hot_keys.split(observations)
        versions = _versions_by_window(non_hot_df, ["hash", "key"]).unionByName(
            _versions_by_time_bucket(hot_df)
        )
    return versions.selectExpr(
        "key.*", "version_no", f"value AS {quoted(value_col)}", "valid_from", "valid_to"
    )


def pair_consecutive_rows(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Pair each row with the next row for the same key, in time order.

    Returns ``key`` and the structs ``earlier`` and ``later``. ``df`` must have one row per key and
    timestamp. Hot keys are bucketed by time as in :func:`build_version_history`.
    """

    def pair_with_previous(
        segments: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("time")
        pairs = segments.select(
            key, F.lag("last").over(window).alias("earlier"), "later"
        )
        return pairs.filter(F.isnotnull("earlier"))

    rows, row_count, _ = materialize_and_measure(
        df.select(key, column(time_col).alias("time"), F.struct("*").alias("later"))
    )
    rows = rows.withColumn("last", F.col("later"))
    hot_keys = (
        find_hot_keys(rows, [key])
        if row_count > task_row_limit(df.sparkSession)
        else None
    )
    if hot_keys is None:
        return pair_with_previous(rows, [key])
    hot_df, non_hot_df = hot_keys.split(rows)
    bucketed = hot_df.withColumn(
        "slice", F.floor(F.unix_seconds("time") / TIME_BUCKET_SECONDS)
    )
    bucket_summaries = bucketed.groupBy(key, "slice").agg(
        F.min("time").alias("time"),
        F.min_by("later", "time").alias("later"),
        F.max_by("last", "time").alias("last"),
    )
    return (
        pair_with_previous(non_hot_df, [key])
        .union(pair_with_previous(bucketed, [key, "slice"]))
        .union(pair_with_previous(bucket_summaries, [key]))
    )


def _versions_by_window(
    observations: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    is_first = F.row_number().over(window) == 1
    has_changed = ~F.col("value").eqNullSafe(F.lag("value").over(window))
    version_starts = (
        observations.withColumn("starts", is_first | has_changed)
        .filter("starts")
        .drop("starts")
    )
    return version_starts.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _versions_by_time_bucket(observations: DataFrame) -> DataFrame:
    bucketed = observations.withColumn(
        "slice", F.floor(F.unix_seconds("valid_from") / TIME_BUCKET_SECONDS)
    )
    bucket_versions = materialize(_versions_by_window(bucketed, ["slice", "key"]))
    return (
        bucket_versions.join(_link_time_buckets(bucket_versions), ["slice", "key"])
        .filter("version_no > carried_over")
        .selectExpr(
            *observations.columns,
            "int(versions_before + version_no - carried_over) AS version_no",
            "nvl(valid_to, next_start) AS valid_to",
        )
    )


def _link_time_buckets(bucket_versions: DataFrame) -> DataFrame:
    """Compute the version offsets and boundaries needed to merge a key's time buckets.

    ``carried_over`` is 1 if the bucket's first version repeats the previous bucket's last value.
    ``next_start`` is the time of the first value change in any later bucket.
    """
    bucket_summaries = bucket_versions.groupBy("key", "slice").agg(
        F.expr("count(*) AS local_versions"),
        F.expr("min_by(value, version_no) AS first_value"),
        F.expr("max_by(value, version_no) AS last_value"),
        F.expr("min(valid_from) AS first_time"),
        F.expr("min(valid_to) AS second_time"),
    )
    asc_window = Window.partitionBy("key").orderBy("slice")
    desc_window = Window.partitionBy("key").orderBy(F.desc("slice"))
    matches_previous = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(asc_window)
    )
    carried_over = ((F.row_number().over(asc_window) > 1) & matches_previous).cast(
        "int"
    )
    version_count = F.sum(F.expr("local_versions - carried_over"))
    first_start = F.min(F.expr("if(carried_over = 1, second_time, first_time)"))
    preceding_frame = (Window.unboundedPreceding, -1)
    return bucket_summaries.withColumn("carried_over", carried_over).select(
        "key",
        "slice",
        "carried_over",
        F.zeroifnull(
            version_count.over(asc_window.rowsBetween(*preceding_frame))
        ).alias("versions_before"),
        first_start.over(desc_window.rowsBetween(*preceding_frame)).alias("next_start"),
    )
