"""Vector search over a store of item embeddings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.numbers import format_money, zero_if_null
from tillwright.functions.text import is_blank, fill_not_available
from tillwright.functions.vectors import (
    TEXT_DIM,
    VECTOR_DIM,
    slice_features,
    is_finite,
    is_valid_vector,
    l2_norm,
    slice_text_embedding,
    pad_zero_features,
)
from tillwright.operators.matching import find_top_matches
from tillwright.operators.serving import get_product_records
from tillwright.sources.scratch import materialize

DEFAULT_TOP_K = 5
# Oversampling factor that compensates for candidates that no longer have a product record.
CANDIDATES_PER_HIT = 2

HITS_SCHEMA = """
    query_id bigint, rank int, item_id bigint, product_id bigint, name string, category string,
    subcategory string, price decimal(19,4), stock bigint, color string, size string, score double"""


def requested_top_k() -> Column:
    return F.coalesce("top_k", F.lit(DEFAULT_TOP_K))


def request_status() -> Column:
    """Return a request's validation status: the failure reason, or 'ok'."""
    return (
        F.when(is_blank("query_text"), "blank")
        .when(~is_valid_vector("text_vector", TEXT_DIM), "bad_vector")
        .when(requested_top_k() < 1, "bad_k")
        .otherwise("ok")
    )


def query_vectors(requests: DataFrame) -> DataFrame:
    """Return each request's status and, if valid, its padded, L2-normalized vector. Zero vectors stay zero."""
    checked = requests.withColumns(
        {
            "k": requested_top_k(),
            "status": request_status(),
            "norm": l2_norm("text_vector"),
        }
    )
    divisor = F.when(F.col("norm") > 0, F.col("norm")).otherwise(1.0)
    normalized = F.transform(
        pad_zero_features("text_vector"), lambda value: (value / divisor).cast("float")
    )
    return checked.select(
        "query_id",
        "k",
        "status",
        F.when(F.col("status") == "ok", normalized).alias("vector"),
    )


def get_searchable_queries(requests: DataFrame) -> DataFrame:
    """Convert valid requests to queries for `find_top_matches`, which normalizes them in double precision."""
    valid_df = requests.filter(request_status() == "ok")
    return valid_df.select(
        "query_id",
        requested_top_k().alias("k"),
        pad_zero_features("text_vector").alias("vector"),
    )


def get_searchable_items(store: DataFrame) -> DataFrame:
    """Return items with a valid embedding, including those without a product record."""
    return store.filter(is_valid_vector("embedding")).select(
        "item_id", F.col("embedding").alias("vector")
    )


def search_by_inner_product(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Run an exact top-k inner product search. Query zero padding keeps the five numeric features out of the score."""
    return find_top_matches(
        get_searchable_queries(requests), get_searchable_items(store)
    )


def search_by_distance(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Run an exact nearest-neighbor search. Numeric features affect the distance, favoring products near the mean."""
    nearest = find_top_matches(
        get_searchable_queries(requests), get_searchable_items(store), "distance"
    )
    return nearest.withColumn("distance", F.abs("score")).drop("score")


def search_in_stock(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Run an exact top-k search over in-stock items with a positive list price."""
    available_items = get_product_records(store).filter(
        (F.col("stock") > 0) & (F.col("list_price") > 0)
    )
    matches = _join_records(
        search_by_inner_product(requests, available_items), available_items
    )
    return matches.select(
        "query_id", "rank", "item_id", "product_id", "list_price", "stock", "score"
    )


def with_oversampled_k(queries: DataFrame) -> DataFrame:
    return queries.withColumn("k", F.col("k").cast("bigint") * CANDIDATES_PER_HIT)


def search_hits(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return each request's exact search hits, joined to their product records."""
    queries = get_searchable_queries(requests)
    return select_hits(
        find_top_matches(with_oversampled_k(queries), get_searchable_items(store)),
        queries,
        store,
    )


def select_hits(
    candidates: DataFrame, queries: DataFrame, store: DataFrame
) -> DataFrame:
    """Keep each query's top k candidates that have a product record, filling null fields with placeholders."""
    with_record = _join_records(candidates, store)
    ranked = with_record.withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy("rank"))
    )
    return (
        ranked.join(queries.select("query_id", "k"), "query_id")
        .filter(F.col("rank") <= F.col("k"))
        .select(
            "query_id",
            "rank",
            "item_id",
            "product_id",
            fill_not_available("product_name").alias("name"),
            fill_not_available("category").alias("category"),
            fill_not_available("subcategory").alias("subcategory"),
            zero_if_null("list_price").alias("price"),
            zero_if_null("stock").alias("stock"),
            fill_not_available("color").alias("color"),
            fill_not_available("size").alias("size"),
            "score",
        )
    )


def format_answers(
    requests: DataFrame, hits: DataFrame, currency_symbol: str = "$"
) -> DataFrame:
    """Format each request's results for display: one row per hit, or a single 'no_results' row with rank 0."""
    formatted_hits = hits.select(
        "query_id",
        "rank",
        F.lit("success").alias("status"),
        F.max("rank").over(Window.partitionBy("query_id")).alias("total_found"),
        "item_id",
        "name",
        F.concat("category", F.lit(" > "), "subcategory").alias("category_path"),
        F.concat(F.lit(currency_symbol), format_money("price")).alias("price_text"),
        F.concat(F.col("stock").cast("string"), F.lit(" unidades")).alias("stock_text"),
        "color",
        "size",
    )
    answers = requests.select("query_id").join(formatted_hits, "query_id", "left")
    return answers.fillna({"rank": 0, "status": "no_results", "total_found": 0})


def build_responses(answers: DataFrame) -> DataFrame:
    """Build one nested response per request, with products sorted by rank."""
    product = F.struct(
        "rank",
        F.col("item_id").alias("id"),
        "name",
        F.col("category_path").alias("category"),
        F.col("price_text").alias("price"),
        F.col("stock_text").alias("stock"),
        "color",
        "size",
    )
    products = F.sort_array(F.collect_list(F.when(F.col("rank") > 0, product)))
    return answers.groupBy("query_id", "status", "total_found").agg(
        products.alias("products")
    )


def check_vector_health(items: DataFrame) -> DataFrame:
    """Report each vector's dimension and status and, if valid, its text embedding norm and numeric features."""
    dimension = F.array_size("vector")
    status = (
        F.when(F.col("vector").isNull(), "missing")
        .when(dimension != VECTOR_DIM, "wrong_dimension")
        .when(~is_finite("vector"), "not_finite")
        .otherwise("ok")
    )
    valid_vector = F.when(F.col("status") == "ok", F.col("vector"))
    return items.withColumn("status", status).select(
        "item_id",
        dimension.alias("dimension"),
        "status",
        l2_norm(slice_text_embedding(valid_vector)).alias("text_norm"),
        slice_features(valid_vector).alias("features"),
    )


def _join_records(matches: DataFrame, store: DataFrame) -> DataFrame:
    # Materializing gives Spark size statistics, so it can broadcast a small match set instead of shuffling the store.
    return materialize(matches).join(get_product_records(store), "item_id")
