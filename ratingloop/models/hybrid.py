"""Hybrid model that blends collaborative filtering with a content model covering cold-start users and movies."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    nvl2,
)

from ratingloop.config import MAX_RATING, MIN_RATING, ALSSettings
from ratingloop.errors import JobError
from ratingloop.execution import run_concurrently, materialize
from ratingloop.functions.columns import evaluate_once
from ratingloop.functions.ratings import clip_to_scale
from ratingloop.functions.text import distinct_genres
from ratingloop.functions.vectors import to_sql_array, dot
from ratingloop.models.alternation import Page
from ratingloop.models.biases import Biases, damped_ratios
from ratingloop.models.collaborative import RatingModel, Trainer
from ratingloop.models.content import tag_relevance
from ratingloop.models.grid import TileGrid
from ratingloop.operators.components import principal_components
from ratingloop.operators.joins import fits_broadcast_threshold, join_users_and_items
from ratingloop.sources import files
from ratingloop.sources.parquet import write_parquet

COLLABORATIVE_WEIGHT = 0.85

# Number of content features per movie. Each feature's preference coefficient is shrunk towards 0,
# as if there were _PREFERENCE_DAMPING additional ratings showing no preference.
NUM_CONTENT_FEATURES = 8
_PREFERENCE_DAMPING = 60


@dataclass(frozen=True)
class HybridModel:
    """A persisted hybrid model. The content prediction is the global mean plus the user bias plus the movie's
    features (``traits``) weighted by the global (``appeal``) and per-user (``liking``) preferences.
    """

    collaborative: RatingModel
    users: DataFrame
    items: DataFrame
    appeal: list[float]
    weight: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HybridModel":
        return cls(
            RatingModel.load(spark, files.join(path, "collaborative")),
            spark.read.schema(
                "user_id LONG, bias DOUBLE, liking ARRAY<DOUBLE>"
            ).parquet(files.join(path, "users")),
            spark.read.schema("item_id LONG, traits ARRAY<DOUBLE>").parquet(
                files.join(path, "items")
            ),
            **files.read_json(spark, files.join(path, "hybrid.json")),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``cold_start`` and the collaborative, content and hybrid predictions. Only ``cf_rating`` can be null."""
        mean = (
            (MIN_RATING + MAX_RATING) / 2
            if self.collaborative.mean is None
            else self.collaborative.mean
        )
        predictions = self._with_content(
            self.collaborative.predict(rows, "cf_rating"), keys_like=rows
        ).select(
            *rows.columns,
            isnull("cf_rating").alias("cold_start"),
            "cf_rating",
            clip_to_scale(col("_content") + mean).alias("content_rating"),
        )
        blend_expr = f"content_rating + {self.weight!r}D * coalesce(cf_rating - content_rating, 0D)"
        return predictions.selectExpr("*", f"{blend_expr} AS hybrid_rating")

    def _with_content(self, rows: DataFrame, keys_like: DataFrame) -> DataFrame:
        """Add ``_content``, the content model's offset from the mean. ``keys_like`` has the same user-item pairs."""
        global_score = dot(to_sql_array(self.appeal), "traits", NUM_CONTENT_FEATURES)
        zero = lit(0.0)
        if not (rows.isStreaming or fits_broadcast_threshold(self.items)):
            grid = TileGrid(keys_like, self.users, self.items, NUM_CONTENT_FEATURES + 1)
            if grid.beats_joins:
                preferences = nvl2(
                    dot("liking", "liking", NUM_CONTENT_FEATURES),
                    "liking",
                    array_repeat(zero, NUM_CONTENT_FEATURES),
                )
                users = self.users.withColumn(
                    "vector", array_prepend(preferences, coalesce("bias", zero))
                )
                items = self.items.withColumn(
                    "vector", array_prepend("traits", global_score)
                )
                vector_dfs = (df.withColumn("segment", lit(0)) for df in (users, items))
                return grid.offset_products(rows, *vector_dfs, "_content")
        terms = [
            coalesce(term, zero)
            for term in (
                col("bias"),
                global_score,
                dot("liking", "traits", NUM_CONTENT_FEATURES),
            )
        ]
        joined = join_users_and_items(rows, self.users, self.items, keys_like=keys_like)
        return joined.withColumn("_content", evaluate_once(sum(terms, zero)))


def train_hybrid(
    train: DataFrame,
    movies: DataFrame,
    genome_scores: DataFrame,
    path: str,
    settings: ALSSettings = ALSSettings(),
    weight: float = COLLABORATIVE_WEIGHT,
) -> HybridModel:
    """Fit the collaborative and content models and save them, with the blend weight, under ``path``."""
    if not 0 < weight < 1:
        raise JobError(
            f"the collaborative weight must lie strictly between 0 and 1, not {weight}"
        )
    spark = train.sparkSession
    trainer, item_features = run_concurrently(
        spark,
        partial(Trainer, train),
        lambda: write_parquet(
            build_content_features(movies, genome_scores), files.join(path, "items")
        ).rows,
    )
    global_preferences, *_ = run_concurrently(
        spark,
        partial(_fit_global_preferences, trainer.biases, item_features),
        lambda: write_parquet(
            _fit_user_preferences(trainer.biases, item_features),
            files.join(path, "users"),
        ),
        partial(trainer.fit, settings, files.join(path, "collaborative")),
    )
    files.write_json(
        spark,
        files.join(path, "hybrid.json"),
        {"appeal": global_preferences, "weight": weight},
    )
    return HybridModel.load(spark, path)


def build_content_features(movies: DataFrame, genome_scores: DataFrame) -> DataFrame:
    """Compute each movie's ``traits``: the principal components of its genres and tags, scaled to unit variance."""
    genres = movies.select(
        "item_id", explode(distinct_genres()).alias("feature"), lit(1.0).alias("value")
    )
    # Genre names never contain "|", so the prefix keeps tag features from colliding with them.
    tags = tag_relevance(genome_scores)[0].selectExpr(
        "item_id", "'|' || place", "relevance"
    )
    # Co-locate each movie's entries in one file, so summing them shuffles one vector per movie, not one per task.
    entries = materialize(
        genres.union(tags).hint("rebalance", "item_id").withColumn("copies", lit(1))
    )
    item_ids = materialize(
        movies.select("item_id").union(entries.select("item_id")).distinct()
    )
    projection = principal_components(
        item_ids, entries, "item_id", "traits", NUM_CONTENT_FEATURES
    )
    feature_exprs = ["0D"] * NUM_CONTENT_FEATURES
    for i, variance_ratio in enumerate(projection.variance_shares):
        if variance_ratio and variance_ratio > 1e-9:
            feature_exprs[i] = (
                f"traits[{i}] / {math.sqrt(variance_ratio * projection.total_variance)!r}D"
            )
    return projection.rows.selectExpr(
        "item_id", f"array({', '.join(feature_exprs)}) AS traits"
    )


def _damped_slopes(target: str, weight: str):
    """Build an aggregate for the damped regression slope of ``target`` on each feature. The features are
    uncorrelated, so each slope can be fitted independently."""
    slopes = [
        f"coalesce(sum({target} * traits[{i}]) / "
        f"({_PREFERENCE_DAMPING} + sum({weight} * pow(traits[{i}], 2))), 0D)"
        for i in range(NUM_CONTENT_FEATURES)
    ]
    return expr(f"array({', '.join(slopes)})")


def _fit_global_preferences(biases: Biases, traits: DataFrame) -> list[float]:
    return (
        biases.items.join(traits, "item_id")
        .agg(_damped_slopes("item_bias", "1"))
        .first()[0]
    )


def _fit_user_preferences(biases: Biases, traits: DataFrame) -> DataFrame:
    """Fit each user's ``_damped_slopes`` on the bias residuals, locally in the blocks that hold their ratings."""
    training = biases.training
    mean = biases.training.mean
    finalize = partial(damped_ratios, _PREFERENCE_DAMPING)

    def solve_page(
        page: Page, described: np.ndarray, **bias_arrays: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weighted_residuals = page.n * page.residuals(mean, **bias_arrays)
        numerators = [
            page.sums(weighted_residuals * feature[page.partner])
            for feature in described.T
        ]
        denominators = [
            page.sums(page.n * feature[page.partner] ** 2) for feature in described.T
        ]
        sums = np.column_stack(numerators + denominators)
        return finalize(sums), sums[page.split]

    bias_inputs = {
        "own_bias": biases.solved["user"],
        "partner_bias": biases.solved["item"],
    }
    preferences = training.solve(
        "user",
        solve_page,
        finalize,
        described=training.given("item", traits, "traits", NUM_CONTENT_FEATURES),
        **bias_inputs,
    )
    users = biases.users.selectExpr("user_id", "user_bias AS bias")
    return users.join(
        preferences.table().selectExpr("id AS user_id", "values AS liking"), "user_id"
    )
