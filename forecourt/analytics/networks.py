"""Graph analytics on site B's similar-advert links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from forecourt.operators.graphs import connected_components, page_rank
from forecourt.operators.page_state import similar_adverts
from forecourt.session import stored


def _build_similarity_edges(site_b_cards: DataFrame) -> DataFrame:
    return similar_adverts(site_b_cards).select(
        col("advert_id").alias("src"), col("similar_id").alias("dst")
    )


def similar_advert_groups(site_b_cards: DataFrame) -> DataFrame:
    """Return each linked advert with the ID (lowest advert ID) and size of its connected component."""
    edges = stored(_build_similarity_edges(site_b_cards), "links")
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, edges).toDF(
        "advert_id", "group_id", "group_size"
    )


def similar_advert_rank(site_b_cards: DataFrame) -> DataFrame:
    """Compute each linked advert's PageRank as a measure of its exposure through similar-advert links."""
    return page_rank(_build_similarity_edges(site_b_cards)).withColumnRenamed(
        "node", "advert_id"
    )
