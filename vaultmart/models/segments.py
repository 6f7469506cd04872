"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from vaultmart.reports.customers import rfm_values

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM values and ``segment``, numbered in ascending order of spend.

    RFM values span orders of magnitude, so they are log-transformed and standardised first.
    """
    customers = rfm_values(sales)
    logs = [log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS]
    stats = customers.agg(
        *[struct(F.mean(log), stddev_pop(log)) for log in logs]
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", lit(0))

    z_scores = [
        (log - mean) / (stddev or 1) for log, (mean, stddev) in zip(logs, stats)
    ]
    scaled = customers.withColumn("features", array_to_vector(array(z_scores)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(scaled)

    cluster_spend = [
        centroid[RFM_COLUMNS.index("monetary")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(scaled).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
