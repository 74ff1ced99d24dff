"""Jobs that build the catalogue's serving tables: the search index and each movie's nearest neighbours."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from ratingloop.execution import run_concurrently, run_with_scratch_cleanup
from ratingloop.functions.numbers import total
from ratingloop.models.neighbours import MIN_SHARED_FANS, nearest_movies
from ratingloop.operators.phrases import INDEX_KEYS, MOVIES_PER_SHARD, CatalogueIndex
from ratingloop.plans.outcome import Outcome, finish_job
from ratingloop.sources import files
from ratingloop.sources.buckets import BucketSpec, choose_bucket_count
from ratingloop.sources.outputs import Output
from ratingloop.sources.parquet import write_parquet

_LAYOUT_FILE = "_layout.json"


def build_search_index(
    movies: DataFrame, target: str, movies_per_piece: int = MOVIES_PER_SHARD
) -> Outcome:
    """Index titles and genres into ``search_index``, overwriting any existing index. The result is its terms table."""
    spark = movies.sparkSession
    output = Output(spark, target, "search_index")

    def write_index(index: CatalogueIndex) -> Outcome:
        n_terms, n_postings = index.terms.agg(count("*"), total("n_movies")).first()
        tables = vars(index)
        n_buckets = choose_bucket_count(spark, n_postings)

        def write_table(name: str) -> None:
            BucketSpec(n_buckets, INDEX_KEYS[name]).write(
                tables[name], output.draft(name), INDEX_KEYS[name]
            )

        run_concurrently(spark, *[partial(write_table, name) for name in tables])
        schemas = {name: df.schema.toDDL() for name, df in tables.items()}
        files.write_json(
            spark,
            output.draft(_LAYOUT_FILE),
            {"buckets": n_buckets, "schemas": schemas},
        )
        return finish_job(
            "build_search_index",
            index.terms,
            terms=n_terms,
            postings=n_postings,
            buckets=n_buckets,
        )

    outcome = run_with_scratch_cleanup(
        spark, partial(CatalogueIndex.of, movies, movies_per_piece), write_index
    ).published(output)
    return replace(outcome, result=load_search_index(spark, output.folder).terms)


def load_search_index(spark: SparkSession, folder: str) -> CatalogueIndex:
    layout = files.read_json(spark, files.join(folder, _LAYOUT_FILE))

    def read_table(name: str) -> DataFrame:
        schema = StructType.fromDDL(layout["schemas"][name])
        return BucketSpec(layout["buckets"], INDEX_KEYS[name]).read(
            spark, files.join(folder, name), schema
        )

    return CatalogueIndex(**{name: read_table(name) for name in INDEX_KEYS})


def search_phrases(index_folder: str, phrases: DataFrame) -> DataFrame:
    """Search a saved index for every value in the ``phrase`` column. See ``CatalogueIndex.search``."""
    return load_search_index(phrases.sparkSession, index_folder).search(phrases)


def write_similar_movies(
    ratings: DataFrame, target: str, k: int = 10, min_shared_fans: int = MIN_SHARED_FANS
) -> Outcome:
    """Write each movie's ``k`` nearest neighbours to the ``similar_movies`` serving table."""
    output = Output(ratings.sparkSession, target, "similar_movies")
    write_neighbours = partial(
        write_parquet, path=output.draft(), movies=expr("count_if(rank = 1)")
    )
    write_result = run_with_scratch_cleanup(
        ratings.sparkSession,
        partial(nearest_movies, ratings, k, min_shared_fans),
        write_neighbours,
    )
    outcome = finish_job(
        "write_similar_movies",
        write_result.rows,
        rows=write_result.count,
        **write_result.measures
    )
    return outcome.published(output, write_result)
