"""Search by words, and learning which catalog words the shoppers' words stand for."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.numbers import zero_if_null
from tillwright.functions.sql import with_sql
from tillwright.functions.text import words
from tillwright.operators.encoding import MAX_TOKENS
from tillwright.operators.ranking import first_per_group, top_per_group
from tillwright.operators.search import requested_top_k
from tillwright.operators.skew import salted_join
from tillwright.session import BROADCAST_ROWS, get_shuffle_partitions
from tillwright.sources.scratch import materialize

GLOSSARY_SCHEMA = "word string, terms array<string>"


def description_search(
    requests: DataFrame, described: DataFrame, max_tokens: int | None = MAX_TOKENS
) -> DataFrame:
    """Each request's best products by the cosine between word counts, among those that share a word with it.

    Requests can't tell apart products that have the same length and the same counts of the words
    asked for. Such a profile is scored once, which keeps a word that a third of the catalog has
    from pairing each request with a third of the catalog.
    """
    asked = requests.withColumn("k", requested_top_k()).filter(F.col("k") >= 1)
    terms = materialize(
        _count_words(asked, ["query_id", "k"], "query_text", max_tokens, "query")
    )
    term_count, most_wanted = terms.agg(F.count("*"), zero_if_null(F.max("k"))).first()
    few_terms = term_count <= BROADCAST_ROWS.of(requests.sparkSession)

    def join_by_word(
        postings: DataFrame, lookup: DataFrame, spread_by: str
    ) -> DataFrame:
        if few_terms:
            return postings.join(F.broadcast(lookup), "word")
        return salted_join(materialize(postings), lookup, "word", spread_by)

    all_words = _count_words(
        described, ["product_id"], "description", max_tokens, "product"
    )
    members = _group_products_by_profile(
        join_by_word(all_words, terms.select("word").distinct(), "product_id"),
        most_wanted,
    )
    profile_words = (
        members.filter(F.col("product_id") == F.col("profile_id"))
        .repartition(get_shuffle_partitions(requests.sparkSession), "profile_id")
        .select("profile_id", "product_square", F.inline("counts"))
    )
    shared = join_by_word(profile_words, terms, "profile_id")
    lengths = F.sqrt("query_square") * F.sqrt("product_square")
    cosine = F.sum(F.col("query_count") * F.col("product_count")) / F.max(lengths)
    scored = shared.groupBy("profile_id", "query_id", "k").agg(
        (F.floor(cosine * 1e6 + 0.5) / 1e6).alias("score")
    )

    def best(rows: DataFrame, tie_breaker: str) -> DataFrame:
        ranked = top_per_group(
            rows, ["query_id"], [F.desc("score"), tie_breaker], most_wanted
        )
        return ranked.filter(F.col("rank") <= F.col("k"))

    candidates = best(scored, "profile_id").join(
        members.select("profile_id", "product_id"), "profile_id"
    )
    return best(candidates, "product_id").select(
        "query_id", "rank", "product_id", "score"
    )


def learn_lexicon(
    searches: DataFrame,
    min_searches: int = 2,
    min_strength: float = 0.3,
    min_share: float = 0.6,
) -> DataFrame:
    """For each word that shoppers search by, the word of product names that it goes with most.

    `searches` has a `query` and the `hits` that it showed. Strength is the Dice coefficient of the two
    words over those searches, a standard measure for aligning words across languages (Smadja et al., 1996).
    The meaning must also name the best hit of `min_share` of the word's searches, which leaves
    out words like "de" that go with many products. Numbers are no words.
    """

    def vocabulary(text: Column) -> Column:
        return F.filter(
            F.array_distinct(words(text)), lambda word: word.rlike(r"\p{L}{2}")
        )

    examples = materialize(
        searches.select(
            vocabulary(F.col("query")).alias("asked"),
            vocabulary(F.get("hits", 0)["name"]).alias("shown"),
        )
        .filter((F.array_size("asked") > 0) & (F.array_size("shown") > 0))
        .groupBy("asked", "shown")
        .count()
    )
    asked = examples.select(F.explode("asked").alias("word"), "shown", "count")
    shown = examples.select(F.explode("shown").alias("meaning"), "count")
    together = (
        asked.select("word", F.explode("shown").alias("meaning"), "count")
        .groupBy("word", "meaning")
        .agg(F.sum("count").alias("searches"))
        .filter(F.col("searches") >= min_searches)
        .join(asked.groupBy("word").agg(F.sum("count").alias("asked")), "word")
        .join(shown.groupBy("meaning").agg(F.sum("count").alias("shown")), "meaning")
        .withColumn(
            "strength", 2 * F.col("searches") / (F.col("asked") + F.col("shown"))
        )
        .filter(
            (F.col("strength") >= min_strength)
            & (F.col("searches") / F.col("asked") >= min_share)
        )
    )
    strongest = first_per_group(together, ["word"], [F.desc("strength"), "meaning"])
    return strongest.select("word", "meaning", "searches", "strength")


def build_glossary(
    described: DataFrame, lexicon: DataFrame | None = None, weight: int = 3
) -> DataFrame:
    """Every `word` that can lead to a product, and the `terms` of descriptions that it stands for.

    A word of a description stands for itself, and one of the lexicon for its meaning, if a description has that.
    A meaning tends to name the kind of product, so it is listed `weight` times to count for more than a color.
    """
    used = described.select(F.explode(words("description")).alias("word")).distinct()
    entries = used.withColumn("terms", F.array("word"))
    if lexicon is not None:
        meant = salted_join(
            lexicon, used.toDF("meaning"), "meaning", "word", "left_semi"
        )
        entries = entries.union(meant.select("word", F.array_repeat("meaning", weight)))
    return entries.groupBy("word").agg(
        F.sort_array(F.flatten(F.collect_list("terms"))).alias("terms")
    )


def translate_queries(texts: DataFrame, glossary: DataFrame) -> DataFrame:
    """Restate each whole `query` by the glossary's terms for its words. A text without a known word is left out."""
    used = materialize(
        texts.select(
            "query_id", F.explode(F.array_distinct(words("query"))).alias("word")
        )
    )
    known = salted_join(used, glossary, "word", spread_by="query_id")
    terms = F.array_join(F.sort_array(F.flatten(F.collect_list("terms"))), " ")
    return texts.drop("query").join(
        known.groupBy("query_id").agg(terms.alias("query")), "query_id"
    )


def _group_products_by_profile(asked_words: DataFrame, most_wanted: int) -> DataFrame:
    """Products with their `counts` and the `profile_id`, which is the lowest product with that profile.

    Equal scores go to the lower product, so no request gets past a profile's first `most_wanted`.
    """
    counts = F.sort_array(F.collect_list(F.struct("word", "product_count")))
    profiled = asked_words.groupBy("product_id", "product_square").agg(
        counts.alias("counts")
    )
    profile = ["product_square", "counts"]
    members = top_per_group(profiled, profile, ["product_id"], most_wanted).drop("rank")
    return materialize(
        members.withColumn(
            "profile_id", F.min("product_id").over(Window.partitionBy(*profile))
        )
    )


def _count_words(
    texts: DataFrame, keys: list[str], column: str, max_tokens: int | None, side: str
) -> DataFrame:
    """One row per text and word, with the word's count and the sum of the text's squared counts."""
    tokens = (
        words(column) if max_tokens is None else F.slice(words(column), 1, max_tokens)
    )
    counted = "struct(word, array_size(tokens) - array_size(array_remove(tokens, word)) as count)"
    square = (
        "aggregate(counts, 0L, (sum, entry) -> sum + bigint(entry.count) * entry.count)"
    )
    return (
        texts.select(*keys, tokens.alias("tokens"))
        .transform(
            with_sql, counts=f"transform(array_distinct(tokens), word -> {counted})"
        )
        .transform(with_sql, square=square)
        .select(*keys, "square", F.inline_outer("counts"))
        .filter("word is not null")
        .withColumnsRenamed({"square": f"{side}_square", "count": f"{side}_count"})
    )
