"""Find account pairs with similar receiver sets using an exact Jaccard similarity join with prefix filtering.

With receivers ordered by ascending frequency, two sets that overlap enough must share a receiver in their prefixes
(Xiao et al., WWW 2008). Only prefixes are joined, so a receiver that everyone pays generates no candidates by
itself. Where even prefix receivers are frequent, the join key is extended to the first two or more shared receivers.
Identical sets are deduplicated before the search, and the resulting pairs are expanded to the duplicates afterwards.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.nulls import all_not_null
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import Lookup, ShardedJoinInput, lookup_join
from ledgersift.operators.ranking import with_row_number
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

# Maximum number of sets per signature that one task joins against the other sets.
_SETS_PER_SHARD = 256
# Prevents floating-point error from rounding an integer bound up to the next integer.
_EPSILON = 1e-9


def find_similar_counterparty_sets(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    min_similarity: float = 0.6,
    min_receivers: int = 5,
) -> DataFrame:
    """Return sender pairs with at least ``min_receivers`` each and Jaccard similarity of ``min_similarity`` or more."""
    if min_similarity * min_receivers <= 1:
        raise ValueError(
            "The thresholds must require two shared receivers, or every busy receiver pairs its payers."
        )
    payments = transactions.filter(
        rules.is_outgoing(settings) & all_not_null("nameorig", "namedest")
    )
    payments = scratch.spool(
        payments.select(col("nameorig").alias("account"), "namedest").distinct()
    ).rows
    digest = struct(
        *[
            bit_xor(xxhash64(lit(half), "namedest")).alias(half)
            for half in ("high", "low")
        ]
    )
    receiver_sets = payments.groupBy("account").agg(
        count("*").alias("size"), digest.alias("digest")
    )
    receiver_sets = scratch.checkpoint(
        receiver_sets.filter(col("size") >= min_receivers)
    ).rows
    distinct_sets = receiver_sets.groupBy("size", "digest").agg(
        F.min("account").alias("first"), count("*").alias("copies")
    )
    distinct_sets = Lookup(distinct_sets, ["size", "digest"])
    representatives = distinct_sets.rows.select(col("first").alias("account"), "size")
    pairs = _find_similar_pairs(
        scratch.spool(lookup_join(payments, representatives, ["account"])).rows,
        min_similarity,
    )

    self_pairs = distinct_sets.rows.filter(col("copies") > 1).select(
        "first", "first", "size", lit(1.0)
    )
    pairs = pairs.union(self_pairs).withColumn(
        "is_identical", col("smaller") == col("larger")
    )
    duplicates = distinct_sets.join(receiver_sets).filter(
        col("account") != col("first")
    )
    for side in ("smaller", "larger"):
        sharded_duplicates = ShardedJoinInput(
            duplicates.select(col("first").alias(side), "account"),
            [side],
            _SETS_PER_SHARD,
        )
        pair_lookup = Lookup(pairs, [side])
        pairs = pair_lookup.rows.unionByName(
            sharded_duplicates.join(pair_lookup)
            .drop(side)
            .withColumnRenamed("account", side)
        )
    return pairs.filter(~col("is_identical") | (col("smaller") < col("larger"))).select(
        least("smaller", "larger").alias("account_a"),
        greatest("smaller", "larger").alias("account_b"),
        "shared_receivers",
        "similarity",
    )


def _find_similar_pairs(
    account_receivers: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each similar pair as the accounts with the ``smaller`` and ``larger`` set, plus overlap and similarity."""
    # A receiver with one payer is in no intersection; it only counts toward the size of that payer's set.
    payer_counts = (
        account_receivers.groupBy("namedest")
        .agg(count("*").alias("payers"))
        .filter(col("payers") > 1)
    )
    frequency_order = [desc("payers"), desc("namedest")]
    ranked_receivers = with_row_number(
        lookup_join(account_receivers, payer_counts, ["namedest"]),
        ["account"],
        frequency_order,
        "remaining",
    )
    ranked_receivers = scratch.spool(ranked_receivers.drop("payers")).rows

    candidates = Lookup(
        _generate_candidate_pairs(ranked_receivers, min_similarity), ["smaller"]
    )
    receivers = ranked_receivers.select("account", "namedest")
    probes = candidates.join(receivers.withColumnRenamed("account", "smaller"))
    overlap = col("shared_receivers")
    return (
        probes.join(
            receivers.withColumnRenamed("account", "larger"),
            ["larger", "namedest"],
            "left_semi",
        )
        .groupBy("smaller", "larger", "both_sizes")
        .agg(count("*").alias("shared_receivers"))
        .select(
            "smaller",
            "larger",
            overlap,
            (overlap / (col("both_sizes") - overlap)).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def _generate_candidate_pairs(
    ranked_receivers: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs of sets that share a signature and whose overlap upper bounds can both reach the threshold."""
    signatures = _signatures(ranked_receivers, threshold)
    size = col("size")
    smaller_signatures = signatures.filter(
        col("most") >= _min_required_overlap(size, size, threshold)
    )
    smaller, larger = (
        side.select(
            "signature",
            struct("size", "account").alias(name),
            col("most").alias(f"{name}_most"),
        )
        for name, side in (("smaller", smaller_signatures), ("larger", signatures))
    )
    smaller_size = col("smaller.size")
    larger_size = col("larger.size")
    return (
        ShardedJoinInput(larger, ["signature"], _SETS_PER_SHARD)
        .join(Lookup(smaller, ["signature"]))
        .filter(col("smaller") < col("larger"))
        .filter(
            least("smaller_most", "larger_most")
            >= _min_required_overlap(smaller_size, larger_size, threshold)
        )
        .select(
            col("smaller.account").alias("smaller"),
            col("larger.account").alias("larger"),
            (smaller_size + larger_size).alias("both_sizes"),
        )
        .distinct()
    )


def _min_required_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    return ceil((size + other_size) * (threshold / (1 + threshold) * (1 - _EPSILON)))


def _signatures(ranked_receivers: DataFrame, threshold: float) -> DataFrame:
    """Generate prefix signatures: hashes of the receiver sequences that can start a set's overlap with a similar set.

    ``remaining`` counts a set's receivers from the signature's last receiver onward, and ``most`` is the upper bound
    on the overlap. A frequent signature is replaced by its one-receiver extensions if its sets must share that many
    receivers and doing so at least halves the candidate pairs, which is not the case when the sets really are similar.
    """
    remaining = col("remaining")
    min_overlap = ceil(col("size") * (threshold * (1 - _EPSILON)))
    pair_count = count("*") * (count("*") - 1) / 2
    signatures = (
        ranked_receivers.filter(remaining >= min_overlap)
        .withColumn("signature", xxhash64("namedest"))
        .drop("namedest")
    )
    final_signatures = []
    for length in itertools.count(1):
        signatures = signatures.withColumn("most", remaining + length - 1)
        min_remaining = greatest(min_overlap - length, lit(1))
        needs_more_overlap = (
            _min_required_overlap(F.min("size"), F.min("size"), threshold) > length
        )
        is_frequent = needs_more_overlap & (
            pair_count > F.sum(remaining - min_remaining + 1)
        )
        frequent = Lookup(
            signatures.groupBy("signature")
            .agg(when(is_frequent, pair_count).alias("pairs"))
            .dropna(),
            ["signature"],
        )
        if not frequent.row_count:
            return union_by_name([*final_signatures, signatures])
        next_positions = explode(
            when(remaining > min_remaining, sequence(min_remaining, remaining - 1))
        )
        extensions = frequent.join(signatures).select(
            "account", "signature", "pairs", next_positions.alias("remaining")
        )
        extensions = scratch.spool(
            extensions.join(ranked_receivers, ["account", "remaining"])
        ).rows
        extension_stats = extensions.groupBy("signature", "pairs", "namedest").agg(
            pair_count.alias("left")
        )
        extension_stats = extension_stats.groupBy("signature", "pairs").agg(
            F.sum("left").alias("left")
        )
        unextended = Lookup(
            extension_stats.filter(2 * col("left") > col("pairs")).select("signature"),
            ["signature"],
        )
        final_signatures += [
            frequent.join(signatures, "left_anti"),
            unextended.join(signatures, "left_semi"),
        ]
        extended_signature = xxhash64("signature", "namedest").alias("signature")
        signatures = unextended.join(extensions, "left_anti").select(
            "account", "size", "remaining", extended_signature
        )
