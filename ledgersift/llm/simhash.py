"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002; Manku et al., WWW 2007).

The search reads texts once and never shuffles them. Fingerprints are deduplicated first, so any number of
exact duplicates costs no more to search than a single document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, struct, xxhash64

from ledgersift import scratch
from ledgersift.llm.columns import temp_column_name
from ledgersift.llm.hamming import find_spanning_edges
from ledgersift.llm.tasks import Columns, map_text_chunks
from ledgersift.operators.joins import BoundedLookup, Lookup, lookup_join
from ledgersift.operators.network.clusters import connected_components

# A fingerprint is a hot key if it covers more than 1 / _MAX_HOT of the rows, so there are fewer than _MAX_HOT hot keys.
_MAX_HOT = 100_000


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting parameters and the maximum Hamming distance at which two fingerprints match."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

        Lowercases A-Z and splits on ASCII whitespace. Short texts form one shingle; texts with no words return zero.
        """
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
        )


def find_near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id``, the minimum ID in the connected component.

    Null and blank texts have fingerprint zero and are matched like any other. Rows with null IDs are matched too,
    but never supply the component ID: if every ID in a group is null, ``component_id`` is null.
    """
    return _assign_groups(documents, simhash).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group, with all its columns. Ties are broken arbitrarily."""
    row_col = temp_column_name("row")
    group_col = temp_column_name("group")
    members = _assign_groups(documents, simhash).withColumnsRenamed(
        {"row": row_col, "group": group_col}
    )
    grouped = scratch.spool(members.filter(col(group_col).isNotNull())).rows
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    deduped = lookup_join(
        documents.withColumn(row_col, _row_key()),
        grouped.filter(~has_min_id).select(row_col),
        [row_col],
        "left_anti",
    )

    tied_groups = Lookup(
        grouped.filter(has_min_id).groupBy(group_col).count().filter(col("count") > 1),
        [group_col],
    )
    if tied_groups.row_count:
        ties = Lookup(
            tied_groups.join(grouped.filter(has_min_id), "left_semi")
            .select(row_col, group_col)
            .distinct(),
            [row_col],
        )
        deduped = ties.join(deduped, "left_anti").unionByName(
            ties.join(deduped).dropDuplicates([group_col]).drop(group_col)
        )
    return deduped.drop(row_col)


def _row_key() -> Column:
    """Build a compact row key from the ID and text hash, to distinguish rows with duplicate or null IDs."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("digest"))


def _assign_groups(documents: DataFrame, simhash: SimHash) -> DataFrame:
    """Assign each ``row`` a fingerprint, a component ID and a ``group``, which is null for singletons."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                simhash.fingerprint(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    keyed = documents.select("doc_id", "text", _row_key().alias("row"))
    rows, n_rows, _ = scratch.spool(
        map_text_chunks(keyed, compute_fingerprints, "fingerprint long").drop("text")
    )
    fingerprints = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    fingerprints = scratch.checkpoint(fingerprints).rows

    components = connected_components(
        find_spanning_edges(fingerprints, simhash.max_distance)
    )
    component_lookup = BoundedLookup(
        components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    duplicates = (
        component_lookup.join(fingerprints, "left")
        .filter(col("component").isNotNull() | (col("n_rows") > 1))
        .select(
            "fingerprint",
            "first_id",
            "n_rows",
            coalesce("component", "fingerprint").alias("group"),
        )
    )
    min_ids = BoundedLookup(
        duplicates.groupBy("group").agg(F.min("first_id").alias("least_id")), ["group"]
    )
    groups = BoundedLookup(min_ids.join(duplicates.drop("first_id")), ["fingerprint"])
    members = _join_groups(rows, groups, hot_rows=n_rows // _MAX_HOT)
    return members.withColumn("component_id", coalesce("least_id", "doc_id")).drop(
        "least_id", "n_rows"
    )


def _join_groups(rows: DataFrame, groups: Lookup, hot_rows: int) -> DataFrame:
    """Left-join rows to groups on fingerprint. Hot keys use a broadcast join, so their rows are never shuffled."""
    if groups.is_small:
        return groups.join(rows, "left")
    hot = broadcast(groups.rows.filter(col("n_rows") > hot_rows))
    return rows.join(hot, "fingerprint").unionByName(
        groups.join(rows.join(hot, "fingerprint", "left_anti"), "left")
    )
