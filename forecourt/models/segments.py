"""Market segmentation by age, mileage and price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, ln, log1p

from forecourt.models.valuation import priced_listings
from forecourt.session import stored


def listing_segments(cards: DataFrame, n_segments: int = 8, seed: int = 1) -> DataFrame:
    """Assign each priced listing a `segment` using k-means on standardised year, log mileage and log price."""
    listings = stored(priced_listings(cards), "listings")
    # Spark's k-means requires at least two distinct points.
    if not any(
        listings.agg(
            *(F.min(name) < F.max(name) for name in ("year", "miles", "price_usd"))
        ).first()
    ):
        return listings.withColumn("segment", lit(0))
    points = listings.withColumn(
        "point", array_to_vector(array("year", log1p("miles"), ln("price_usd")))
    )
    scaled = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(points)
        .transform(points)
    )
    model = KMeans(
        k=n_segments, seed=seed, maxIter=30, tol=0.02, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).select(*listings.columns, "segment")
