"""Guest segmentation by recency, frequency and spend (RFM), an alternative to point-based tiers."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    floor,
    lit,
    stddev_pop,
    struct,
)

from innledger.functions.dates import date_literal
from innledger.functions.money import total
from innledger.functions.stays import COMPLETED, has_status
from innledger.models.features import feature_vector, clamped_log1p
from innledger.sources.scratch import Scratch

SEGMENTATION_DATE = date(2025, 7, 1)

_MEASURES = ("recency_days", "stays", "spend")
_BINS_PER_STDDEV = 20


def segment_guests(
    bookings: DataFrame, as_of: date = SEGMENTATION_DATE, n_segments: int = 5
) -> DataFrame:
    """Return the RFM measures and k-means ``segment`` of each guest with completed stays.

    The measures are log-transformed and standardized. Guests are then binned on a fine grid and
    k-means is fitted to the weighted bin means, so iteration cost does not grow with the number
    of guests. Each guest is assigned to the centroid nearest to their own feature vector.
    """
    scratch = Scratch(bookings.sparkSession, "segments")
    guests = scratch.save(
        bookings.where(has_status(COMPLETED))
        .groupBy("guest_code")
        .agg(
            datediff(date_literal(as_of), F.max("check_in_date")).alias("recency_days"),
            count("*").alias("stays"),
            total("total_price").alias("spend"),
        )
    )
    if guests.isEmpty():
        return guests.withColumn("segment", lit(0))

    feature_cols = [f"{measure}_scaled" for measure in _MEASURES]
    scaled = guests.withColumns(dict(zip(feature_cols, _standardize_measures(guests))))
    bins = scratch.save(
        scaled.groupBy(*(floor(col(name) * _BINS_PER_STDDEV) for name in feature_cols))
        .agg(
            count("*").alias("guests"),
            *(avg(name).alias(name) for name in feature_cols),
        )
        .select("guests", *feature_cols)
    )
    # The default solver fails if there are fewer distinct points than segments.
    k_means = KMeans(
        k=n_segments,
        weightCol="guests",
        predictionCol="segment",
        solver="row",
        tol=0.01,
        seed=1,
    )
    model = k_means.fit(bins.withColumn("features", feature_vector(feature_cols)))
    segmented = model.transform(
        scaled.withColumn("features", feature_vector(feature_cols))
    )
    return segmented.select(*guests.columns, "segment")


def _standardize_measures(guests: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed measure, or 0 if the measure is constant."""
    log_cols = [expr(clamped_log1p(measure)) for measure in _MEASURES]
    moments = guests.select(*(struct(avg(x), stddev_pop(x)) for x in log_cols)).first()
    return [
        (x - mean) / sd if sd else lit(0.0) for x, (mean, sd) in zip(log_cols, moments)
    ]
