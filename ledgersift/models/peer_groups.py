"""Unsupervised k-means clustering of accounts by behaviour, used to compare a case with its peer group."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    log1p,
    stddev_pop,
    xxhash64,
)

from ledgersift import scratch
from ledgersift.operators.frames import create_single_row_df
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Warehouse

MEASURES = ("sent_count", "received_count", "out_amount", "in_amount", "signal_count")
GROUPS = 8

# A standard deviation this small is floating-point noise on a measure that is constant across accounts.
_MIN_STDDEV = 1e-9
# In standard deviations. The grid cell count depends on this and is nearly independent of the account count.
_CELL_WIDTH = 0.2
_CELL_PARTITIONS = 8


def train(
    warehouse: Warehouse, accounts: DataFrame, max_clusters: int = GROUPS, seed: int = 1
) -> None:
    """Fit and save scaling parameters for the log-transformed measures, and up to ``max_clusters`` centroids."""
    log_features = [log1p(name) for name in MEASURES]
    means, stddevs = accounts.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    means = [mean or 0.0 for mean in means]
    scales = [1 / stddev if (stddev or 0) > _MIN_STDDEV else 0.0 for stddev in stddevs]
    centroids = [[0.0] * len(MEASURES)]
    if any(scales):
        cells = _aggregate_grid_cells(accounts, _standardize_features(means, scales))
        # Spark's k-means fails if initialized with fewer than k centroids; randomly sampling k cells prevents that.
        kmeans = KMeans(
            initMode="random", seed=seed, maxIter=100, tol=0.005, weightCol="accounts"
        )
        model = kmeans.setK(min(max_clusters, cells.row_count)).fit(cells.rows)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    warehouse.replace(
        tables.PEER_GROUP_MODEL,
        create_single_row_df(
            warehouse.spark, means=means, scales=scales, centres=centroids
        ),
    )


def assign(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Add the ``peer_group`` of the nearest stored centroid, including for accounts not seen in training."""
    model = warehouse.read(tables.PEER_GROUP_MODEL).first()
    features = {
        f"_{name}": value
        for name, value in zip(
            MEASURES, _standardize_features(model.means, model.scales), strict=True
        )
    }
    distances = array(
        *[
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(features, centroid, strict=True)
            )
            for centroid in model.centres
        ]
    )
    nearest_cluster = (array_position("_distances", array_min("_distances")) - 1).cast(
        "int"
    )
    distances_df = accounts.withColumns(features).withColumn("_distances", distances)
    return distances_df.select(*accounts.columns, nearest_cluster.alias("peer_group"))


def _aggregate_grid_cells(
    accounts: DataFrame, features: list[Column]
) -> scratch.MaterializedResult:
    """Aggregate accounts into one weighted point per cell of a fine grid to keep k-means iterations cheap.

    Cells are partitioned and sorted deterministically because the initial centroids are sampled by position.
    """
    cell_id = xxhash64(*[floor(feature / _CELL_WIDTH) for feature in features]).alias(
        "cell"
    )
    centroid = array_to_vector(array(*map(avg, features))).alias("features")
    cells_df = accounts.groupBy(cell_id).agg(centroid, count("*").alias("accounts"))
    return scratch.checkpoint(
        cells_df.repartition(_CELL_PARTITIONS, "cell").sortWithinPartitions("cell")
    )


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (log1p(name) - mean) * scale
        for name, mean, scale in zip(MEASURES, means, scales, strict=True)
    ]
