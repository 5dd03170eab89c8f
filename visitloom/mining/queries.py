"""Entry points that run the graph and pattern analyses on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from visitloom.mining import accounts, co_clicks, page_value, patterns, product_graph
from visitloom.sources.dataset import read_actions


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category pairs clicked in the same sessions, with their lift."""
    return co_clicks.category_affinity(read_actions(spark, folder))


def also_clicked_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each product, the five others most often clicked in the same session."""
    return co_clicks.also_clicked(read_actions(spark, folder))


def product_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the click transition graph."""
    return product_graph.compute_pagerank(read_actions(spark, folder))


def product_click_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's hop count from the most clicked product in the click transition graph."""
    return product_graph.compute_click_distances(read_actions(spark, folder))


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of products that shoppers browse together."""
    return product_graph.detect_communities(read_actions(spark, folder))


def page_payment_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that a visitor on each page eventually pays."""
    return page_value.page_payment_probability(read_actions(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts that are connected through shared sessions, such as households."""
    return accounts.find_linked_accounts(read_actions(spark, folder))


def frequent_order_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product pairs and triples that are frequently ordered together."""
    return patterns.mine_frequent_order_itemsets(read_actions(spark, folder))


def frequent_category_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent sequences of two to four category clicks within a session."""
    return patterns.mine_frequent_category_sequences(read_actions(spark, folder))
