"""Product search pipelines for search requests and for searches in the shopper command log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import is_blank, normalize_whitespace
from tillwright.functions.vectors import (
    TEXT_DIM,
    is_nonzero_vector,
    is_valid_vector,
    pad_zero_features,
)
from tillwright.operators import search, sessions
from tillwright.operators.commands import ADD, SEARCH, get_valid_commands
from tillwright.operators.encoding import DEFAULT_ENCODER, TextEncoder
from tillwright.operators.session_reports import resolved_adds
from tillwright.operators.skew import salted_join
from tillwright.operators.word_search import translate_queries
from tillwright.plans.index_build import IndexEdition, SearchStore
from tillwright.session import run_concurrently
from tillwright.sources.scratch import checkpoint, materialize
from tillwright.sources.vector_index import VectorIndex, warn_on_dimension_mismatch


def answer_requests(
    store: DataFrame, requests: DataFrame, output_folder: str
) -> DataFrame:
    """Overwrite `responses` in the output folder with one JSON line per request, and return the answers as rows.

    Exceptions propagate so that a failure stops the job instead of looking like an empty search result.
    """
    answers, _ = run_concurrently(
        store.sparkSession,
        lambda: materialize(
            search.format_answers(requests, search.search_hits(requests, store))
        ),
        lambda: warn_on_dimension_mismatch(store, "embedding"),
    )
    search.build_responses(answers).write.mode("overwrite").json(
        f"{output_folder}/responses"
    )
    return answers


def find_text_hits(
    edition: IndexEdition,
    text_queries: DataFrame,
    encoder: TextEncoder = DEFAULT_ENCODER,
    probes: int | None = None,
) -> DataFrame:
    """Search a single published index edition for the full text of each query (`query_id`, `query`, `k`).

    For a lexical encoder, queries are first translated into the catalog's vocabulary, so a query with no
    known words returns no hits. Raises ValueError if the store was built with a different encoder.
    """
    if edition.encoder_name != encoder.name:
        raise ValueError(
            f"The store was built with the encoder {edition.encoder_name}, not {encoder.name}."
        )
    valid_queries = text_queries.filter(~is_blank("query") & (F.col("k") >= 1))
    if not encoder.knows_meaning:
        valid_queries = translate_queries(valid_queries, edition.glossary())
    vector = pad_zero_features(encoder.encode("query", whole=True))
    queries = checkpoint(
        valid_queries.select("query_id", "k", vector.alias("vector"))
    ).filter(is_nonzero_vector("vector"))
    candidates = edition.index.search(search.with_oversampled_k(queries), probes)
    return search.select_hits(candidates, queries, edition.records())


def find_products(
    store: SearchStore,
    requests: DataFrame,
    encoder: TextEncoder = DEFAULT_ENCODER,
    probes: int | None = None,
) -> DataFrame:
    """Return the ranked records matching each request's `query_text`, or a single 'no_results' row with rank 0."""
    edition = store.current()
    hits = find_text_hits(edition, _to_text_queries(requests), encoder, probes).select(
        "query_id", "rank", "item_id"
    )
    matches = (
        materialize(hits)
        .join(edition.records(), "item_id")
        .withColumn("status", F.lit("success"))
    )
    answers = (
        requests.select("query_id")
        .join(matches, "query_id", "left")
        .fillna({"rank": 0, "status": "no_results"})
    )
    fields = (
        "item_id",
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "list_price",
        "stock",
    )
    return answers.select("query_id", "rank", "status", *fields)


def answer_texts(
    store: SearchStore,
    requests: DataFrame,
    encoder: TextEncoder = DEFAULT_ENCODER,
    probes: int | None = None,
) -> DataFrame:
    """Return display-ready answers for requests that have only a `query_text`."""
    return search.format_answers(
        requests,
        find_text_hits(store.current(), _to_text_queries(requests), encoder, probes),
    )


def get_logged_searches(log: DataFrame) -> DataFrame:
    """Extract and materialize the valid search commands from a command log."""
    return materialize(
        get_valid_commands(log, SEARCH).select(
            "command_id", "session_id", "query", "top_k", "hits"
        )
    )


def answer_searches(
    store: SearchStore,
    searches: DataFrame,
    encoder: TextEncoder = DEFAULT_ENCODER,
    probes: int | None = None,
) -> DataFrame:
    """Return the hits for every logged search. Each distinct query is run once, with its largest `top_k`."""
    queries = materialize(
        searches.groupBy("query").agg(
            F.min("command_id").alias("query_id"), F.max("top_k").alias("k")
        )
    )
    return _fan_out_hits(
        searches,
        queries,
        find_text_hits(store.current(), queries, encoder, probes),
        "query",
    )


def answer_encoded_searches(
    index: VectorIndex, records: DataFrame, searches: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Like `answer_searches`, but use the precomputed `text_vector` embedding of each `command_id`.

    Each distinct vector is searched once. Searches with a missing, invalid or zero vector return no hits.
    """
    valid_vectors = vectors.filter(
        is_valid_vector("text_vector", TEXT_DIM) & is_nonzero_vector("text_vector")
    )
    hashed_vectors = valid_vectors.withColumn("content", F.xxhash64("text_vector"))
    keyed_searches = materialize(
        searches.filter("top_k >= 1")
        .drop("hits")
        .join(hashed_vectors.drop("text_vector"), "command_id")
    )
    distinct_queries = materialize(
        keyed_searches.groupBy("content").agg(
            F.min("command_id").alias("query_id"), F.max("top_k").alias("k")
        )
    )
    query_vectors = valid_vectors.select(
        F.col("command_id").alias("query_id"),
        pad_zero_features("text_vector").alias("vector"),
    )
    queries = checkpoint(distinct_queries.join(query_vectors, "query_id"))
    hits = search.select_hits(
        index.search(search.with_oversampled_k(queries)), queries, records
    )
    return _fan_out_hits(keyed_searches, distinct_queries, hits, "content")


def with_live_hits(log: DataFrame, hits: DataFrame) -> DataFrame:
    """Replace the logged hits with those from `answer_searches`, preserving the shoppers' selections.

    A logged cart add references a hit by its old item id or its rank, and neither carries over to the new results.
    Each add is therefore resolved against the logged hits first, then remapped to the matching live hit's item id.
    """
    ranked_hit = F.struct(
        "rank",
        F.struct("item_id", "name", "price", "stock", "color", "size").alias("hit"),
    )
    hit_lists = materialize(
        hits.groupBy("command_id").agg(
            F.sort_array(F.collect_list(ranked_hit))["hit"].alias("hits")
        )
    )
    searches = (
        log.filter(F.col("tool") == SEARCH).drop("hits").dropDuplicates(["command_id"])
    )
    adds = log.filter(F.col("tool") == ADD).dropDuplicates(["command_id"])
    remapped_adds = adds.join(_remap_cart_adds(log, hit_lists), "command_id", "left")
    remapped_adds = remapped_adds.withColumn(
        "arguments", F.coalesce("choice", "arguments")
    ).drop("choice")
    updated_commands = materialize(
        searches.join(hit_lists, "command_id", "left").unionByName(remapped_adds)
    )
    return log.filter(F.isnull("tool") | ~F.col("tool").isin(SEARCH, ADD)).unionByName(
        updated_commands
    )


def _fan_out_hits(
    searches: DataFrame, queries: DataFrame, hits: DataFrame, join_key: str
) -> DataFrame:
    """Join each query's hits to all searches with the same `join_key`, limited to each search's `top_k`."""
    keyed_hits = hits.join(queries.select("query_id", join_key), "query_id")
    joined = salted_join(
        searches.drop("hits"), keyed_hits, join_key, spread_by="command_id"
    )
    top_hits = joined.filter(F.col("rank") <= F.col("top_k"))
    return top_hits.select(
        "command_id", "session_id", "query", *hits.drop("query_id").columns
    )


def _to_text_queries(requests: DataFrame) -> DataFrame:
    return requests.select(
        "query_id",
        F.col("query_text").alias("query"),
        search.requested_top_k().alias("k"),
    )


def _remap_cart_adds(log: DataFrame, hit_lists: DataFrame) -> DataFrame:
    """Build new arguments for each valid cart add, matching a live hit by product name and falling back to rank."""

    def normalize_name(text: Column) -> Column:
        return F.lower(normalize_whitespace(text))

    adds = materialize(
        resolved_adds(
            sessions.replay(sessions.filter_cart_commands(log), sessions.HIT_STEPS)
        )
    )
    adds_with_hits = salted_join(
        adds.dropna(subset=["search_id"]),
        hit_lists.toDF("search_id", "hits"),
        "search_id",
        "command_id",
    )
    name_matches = F.filter(
        "hits", lambda hit: normalize_name(hit["name"]) == normalize_name(F.col("name"))
    )
    variant_matches = F.filter(
        name_matches,
        lambda hit: (hit["color"] == F.col("color")) & (hit["size"] == F.col("size")),
    )
    # A requested id that matched no logged hit can only refer to a rank.
    rank = F.coalesce("hit_rank", "requested_id")
    rank_match = F.when(
        rank.between(1, F.size("hits")), F.get("hits", (rank - 1).cast("int"))
    )
    item_id = F.coalesce(F.get(variant_matches, 0), F.get(name_matches, 0), rank_match)[
        "item_id"
    ]
    return adds_with_hits.select(
        "command_id",
        F.to_json(F.struct(item_id.alias("product_id"), "quantity")).alias("choice"),
    )
