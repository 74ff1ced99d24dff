"""Batch phrase search over the movie catalogue using an inverted index.

A *term* is a genre or a title n-gram of one to three characters. Genres and phrases of up to three characters are
resolved from their posting list alone. For a longer phrase, the posting list of its rarest trigram gives the
candidate titles. Each candidate is read once, however many phrases need it, and its substrings are joined to the
phrases, so a phrase is never paired with a title that does not contain it. Matching is case-insensitive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_or,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ratingloop.execution import materialize, create_scratch_path
from ratingloop.functions.text import distinct_genres
from ratingloop.operators.joins import lookup
from ratingloop.sources.parquet import write_parquet

# Longer posting lists are sharded so that the join on a very common term is spread across many tasks.
MOVIES_PER_SHARD = 50_000

# For title terms, ``kind`` is the n-gram length.
_GENRE, _TRIGRAM = 0, 3
_TERM_KEY = ["kind", "term"]
_SHARD_KEY = [*_TERM_KEY, "piece"]

# Join keys for each index table. Bucketing a table by its keys avoids shuffling it during a search.
INDEX_KEYS = {"terms": _TERM_KEY, "postings": _SHARD_KEY, "titles": ["item_id"]}


@dataclass(frozen=True)
class CatalogueIndex:
    """Inverted index: movie counts per term (``terms``), posting lists (``postings``) and ``titles`` to verify matches."""

    terms: DataFrame
    postings: DataFrame
    titles: DataFrame

    @classmethod
    def of(
        cls, movies: DataFrame, movies_per_shard: int = MOVIES_PER_SHARD
    ) -> "CatalogueIndex":
        lowercase_df = movies.selectExpr(
            "item_id", "lower(title) AS title", "lower(genres) AS genres"
        )
        terms_by_kind = array(
            distinct_genres(),
            *[_distinct_ngrams("title", length) for length in range(1, _TRIGRAM + 1)],
        )
        term_arrays_df = lowercase_df.select(
            "item_id", posexplode(terms_by_kind).alias("kind", "terms")
        )
        movie_terms_df = materialize(
            term_arrays_df.select("kind", explode("terms").alias("term"), "item_id")
        )
        term_counts_df = movie_terms_df.groupBy(*_TERM_KEY).agg(
            count("*").alias("n_movies")
        )
        terms_df = materialize(
            term_counts_df.withColumn(
                "pieces", ceil(col("n_movies") / movies_per_shard)
            )
        )
        shard_id = pmod(xxhash64("item_id"), "pieces").alias("piece")
        postings_df = lookup(movie_terms_df, terms_df, _TERM_KEY).select(
            *_TERM_KEY, shard_id, "item_id"
        )
        return cls(terms_df, postings_df, lowercase_df.drop("genres"))

    def search(self, phrases: DataFrame) -> DataFrame:
        """Return one row per distinct ``phrase`` and matching movie, with ``in_title`` and ``in_genres`` flags.

        Titles match by substring, even within a word, and genres match by equality. Null and empty phrases
        match nothing. Only the required posting lists and titles are fetched from the index, each of them once.
        """
        queries_df = (
            phrases.select("phrase")
            .filter("phrase != ''")
            .distinct()
            .withColumn("text", lower("phrase"))
        )
        plans_df = materialize(self._plan(queries_df))
        postings_df = self._fetch("postings", _explode_shards(plans_df))

        direct_postings_df = _explode_shards(plans_df.filter("NOT is_long")).join(
            postings_df, _SHARD_KEY
        )
        direct_hits_df = direct_postings_df.selectExpr(
            "phrase", "item_id", f"kind != {_GENRE} AS in_title"
        )

        long_plans_df = plans_df.filter("is_long")
        titles_df = self._fetch(
            "titles",
            postings_df.join(
                _explode_shards(long_plans_df).select(*_SHARD_KEY).distinct(),
                _SHARD_KEY,
                "semi",
            ),
        )
        hits_df = direct_hits_df.union(
            _find_occurrences(
                long_plans_df.select("phrase", "text"), titles_df
            ).withColumn("in_title", lit(True))
        )
        match_flags = [
            bool_or("in_title").alias("in_title"),
            bool_or(~col("in_title")).alias("in_genres"),
        ]
        return hits_df.groupBy("phrase", "item_id").agg(*match_flags)

    def _plan(self, wanted: DataFrame) -> DataFrame:
        """Select each phrase's rarest term, separately for the genre lookup and the title lookup.

        ``is_long`` is true if the phrase is longer than that term. A lookup is dropped if any of its terms is
        missing from the index.
        """
        title_terms = when(
            F.length("text") > _TRIGRAM, _distinct_ngrams("text", _TRIGRAM)
        ).otherwise(array("text"))
        stack_expr = f"stack(2, {_GENRE}, array(text), least(length(text), {_TRIGRAM}), of_title) AS (kind, terms)"
        term_arrays_df = wanted.withColumn("of_title", title_terms).selectExpr(
            "phrase", stack_expr
        )
        query_terms_df = materialize(
            term_arrays_df.select("phrase", "kind", explode("terms").alias("term"))
        )
        grouped_terms = lookup(
            query_terms_df, self._fetch("terms", query_terms_df), _TERM_KEY
        ).groupBy("phrase", "kind")
        rarest_df = grouped_terms.agg(
            array_min(collect_list(struct("n_movies", "term", "pieces"))).alias(
                "rarest"
            )
        )
        plans_df = rarest_df.selectExpr(
            "phrase", "lower(phrase) AS text", "kind", "rarest.*"
        ).filter("n_movies > 0")
        return plans_df.withColumn("is_long", col("text") != col("term"))

    def _fetch(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        """Return the matching rows of an index table, materialized so that later shuffle joins can split hot keys."""
        join_keys = INDEX_KEYS[table_name]
        return materialize(
            getattr(self, table_name).join(
                keys_df.select(*join_keys).distinct(), join_keys, "semi"
            )
        )


def _explode_shards(terms_df: DataFrame) -> DataFrame:
    return terms_df.withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))


def _distinct_ngrams(text_col: str, length: int) -> Column:
    """Return the distinct character n-grams of the given length."""
    slots_expr = f"array_repeat(0, length({text_col}) - {length - 1})"
    return expr(
        f"array_distinct(transform({slots_expr}, (_, start) -> substring({text_col}, start + 1, {length})))"
    )


def _find_occurrences(phrases_df: DataFrame, titles_df: DataFrame) -> DataFrame:
    """Return ``phrase`` and ``item_id`` for each occurrence of a phrase's ``text`` in a title.

    The join key ``opening`` is the longest prefix of a text whose length is a power of two. Titles are therefore
    exploded into substrings of only those few lengths. Full-length substrings are generated only where a prefix
    matches, and only for the lengths of the texts with that prefix.
    """
    prefix_lengths_df = phrases_df.selectExpr(
        "text", "shiftleft(1, length(bin(length(text))) - 1) AS span"
    )
    grouped_by_prefix = prefix_lengths_df.groupBy(expr("left(text, span) AS opening"))
    prefixes = write_parquet(
        grouped_by_prefix.agg(collect_set(F.length("text")).alias("lengths")),
        create_scratch_path(phrases_df.sparkSession, "openings"),
        spans=bit_or(F.length("opening")),
    )
    prefix_lengths = [
        lit(1 << power)
        for power in range(31)
        if (prefixes.measures["spans"] or 0) >> power & 1
    ]
    substrings_df = (
        titles_df.select(
            "item_id",
            "title",
            explode(array(*prefix_lengths).cast("array<int>")).alias("span"),
        )
        .filter("span <= length(title)")
        .selectExpr("*", "explode(sequence(1, length(title) - span + 1)) AS start")
        .selectExpr(
            "item_id",
            "substr(title, start, span) AS opening",
            "substr(title, start + span, span) AS rest",
        )
    )
    prefix_matches_df = lookup(
        substrings_df, prefixes.rows, ["opening"], "inner"
    ).selectExpr("*", "explode(lengths) AS n")
    candidates_df = prefix_matches_df.filter("n <= length(opening || rest)").selectExpr(
        "item_id", "left(opening || rest, n) AS text"
    )
    return (
        materialize(candidates_df).join(phrases_df, "text").select("phrase", "item_id")
    )
