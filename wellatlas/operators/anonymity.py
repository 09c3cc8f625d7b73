"""K-anonymization: suppress quasi-identifiers until enough people share each combination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import materialize
from wellatlas.operators.aggregates import top_per_group
from wellatlas.operators.joins import lookup_join

SUPPRESSED = "*"


def k_anonymize(
    df: DataFrame, person_col: str, quasi_identifiers: Sequence[str], k: int
) -> DataFrame:
    """Suppress each row's leading string ``quasi_identifiers`` as needed for k-anonymity.

    The added ``hidden_traits`` column is the number suppressed, or null if even suppressing all of
    them is not enough.

    Each pass releases the groups of pending rows that have at least ``k`` distinct people, then
    suppresses one more column for the rest. Null is treated as a regular value. The passes use at
    most ``k`` people per finest-grained group, which is enough to tell whether a union has ``k``.
    """

    def get_visible_values(num_suppressed: int) -> Column:
        return F.slice("_traits", num_suppressed + 1, len(quasi_identifiers))

    keyed_df = df.withColumn("_traits", F.array(*quasi_identifiers))
    people_df = top_per_group(
        keyed_df.select("_traits", person_col).distinct(), ["_traits"], [person_col], k
    )
    people_df = materialize(
        people_df.withColumn("hidden_traits", F.lit(None).cast("int"))
    )
    for num_suppressed in range(len(quasi_identifiers) + 1):
        grouped_df = people_df.withColumn("group", get_visible_values(num_suppressed))
        pending_groups = grouped_df.filter(F.isnull("hidden_traits")).groupBy("group")
        releasable_df = pending_groups.agg(
            F.count_distinct(person_col).alias("size")
        ).filter(F.col("size") >= k)
        suppression_level = F.coalesce(
            "hidden_traits", F.when(F.isnotnull("size"), num_suppressed)
        )
        joined_df = lookup_join(grouped_df, releasable_df, ["group"], "left")
        people_df = joined_df.withColumn("hidden_traits", suppression_level).drop(
            "size"
        )
    levels_df = people_df.select("_traits", "hidden_traits").distinct()
    masked_cols = {
        name: F.when(F.col("hidden_traits") <= i, F.col(name)).otherwise(SUPPRESSED)
        for i, name in enumerate(quasi_identifiers)
    }
    return (
        lookup_join(keyed_df, levels_df, ["_traits"])
        .withColumns(masked_cols)
        .drop("_traits")
    )
