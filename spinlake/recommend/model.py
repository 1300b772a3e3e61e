"""Training, persistence and scoring for the implicit-feedback ALS model (Hu, Koren and Volinsky, ICDM 2008)."""

import logging
from collections.abc import Callable, Hashable
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size

from spinlake.functions.vectors import is_vector, norm, scaled
from spinlake.operators.joins import lookup_join
from spinlake.operators.vector_search import best_items
from spinlake.recommend.matrix import Dictionaries
from spinlake.recommend.wide_factors import alternate, in_blocks
from spinlake.sources.served import ServedTable
from spinlake.workspace import Result, materialize, create_small_df

log = logging.getLogger(__name__)

RANK = 10
LIST_LENGTH = 10

_MAX_BLOCK_SIZE = 5_000_000

# Above this rank, MLlib only initializes the factors and ``wide_factors`` fits the same model faster.
_HIGH_RANK_THRESHOLD = 32


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``alpha`` is the confidence added per play.

    Users and songs are each partitioned into ``blocks`` that are solved in parallel; use one per few million ratings.
    Both ``blocks`` and ``seed`` determine the initial factors, so the same settings reproduce a model on any cluster.
    """

    rank: int = RANK
    iterations: int = 10
    regularisation: float = 0.1
    alpha: float = 1.0
    blocks: int = 4
    seed: int = 17


class AlsFitCache(ExitStack):
    """Cache of intermediate results shared by fits on the same ratings. Results are valid until the context exits."""

    def __init__(self):
        super().__init__()
        self._locks, self._results = {}, {}

    def once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the cached result for ``key``, calling ``compute`` on a cache miss. Thread-safe."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def factorize(
    ratings: DataFrame, settings: AlsSettings, shared_cache: AlsFitCache | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return user and item factors (``id``, ``features``) for materialized ``user``, ``item``, ``rating`` rows.

    The job fails if an ID does not fit in 32 bits.
    """
    spark = ratings.sparkSession
    num_ratings = ratings.count()
    if not num_ratings:
        empty_factors = create_small_df(spark, [], "id int, features array<float>")
        return empty_factors, empty_factors
    log.info("Fitting %d ratings with %s", num_ratings, settings)
    if num_ratings > settings.blocks * _MAX_BLOCK_SIZE:
        log.warning(
            "%d ratings need about %d blocks, not %d.",
            num_ratings,
            num_ratings // _MAX_BLOCK_SIZE + 1,
            settings.blocks,
        )
    als = ALS(
        implicitPrefs=True,
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularisation,
        alpha=settings.alpha,
        seed=settings.seed,
        checkpointInterval=5,
    ).setNumBlocks(settings.blocks)
    if (
        settings.rank > _HIGH_RANK_THRESHOLD
        and settings.iterations
        and settings.regularisation
    ):
        with nullcontext(shared_cache) if shared_cache else AlsFitCache() as cache:
            num_blocks = settings.blocks
            initial_factors = cache.once(
                ("start", settings.rank, settings.seed, num_blocks),
                lambda: _initialize_user_factors(ratings, als),
            )
            rating_blocks = cache.once(
                ("blocks", num_blocks),
                lambda: cache.enter_context(in_blocks(ratings, num_blocks)),
            )
            return alternate(
                rating_blocks,
                initial_factors,
                settings.iterations,
                settings.regularisation,
                settings.alpha,
            )
    model = als.fit(ratings)
    return model.userFactors, model.itemFactors


def _initialize_user_factors(ratings: DataFrame, als: ALS) -> DataFrame:
    # Initial factors depend only on the users. Keep each user's min and max item so MLlib still validates the ID range.
    item_bounds = ratings.groupBy("user").agg(
        array(F.min("item"), F.max("item")).alias("items")
    )
    return (
        als.setMaxIter(0)
        .fit(item_bounds.selectExpr("user", "explode(items) AS item", "1F AS rating"))
        .userFactors
    )


@dataclass(frozen=True)
class Ratings:
    """Play counts keyed by dense user and song indices, materialized once for reuse across fits."""

    cells: DataFrame
    dictionaries: Dictionaries

    @classmethod
    def of(cls, plays: DataFrame) -> "Ratings":
        """Build ratings from play counts. Items are song titles, so a user's plays are summed across artists."""
        dictionaries = Dictionaries.fit(plays)
        by_user_item = dictionaries.encode(plays).groupBy(
            col("user_idx").alias("user"), col("song_idx").alias("item")
        )
        return cls(
            materialize(
                by_user_item.agg(F.sum("play_count").cast("float").alias("rating"))
            ),
            dictionaries,
        )


@dataclass(frozen=True)
class FactorModel:
    """A model's user factors (``user_id``, ``features``) and song factors (``song_idx``, ``song``, ``features``)."""

    users: DataFrame
    songs: DataFrame
    rank: int = RANK

    @classmethod
    def fit(
        cls,
        ratings: Ratings,
        settings: AlsSettings = AlsSettings(),
        shared_cache: AlsFitCache | None = None,
    ) -> "FactorModel":
        """Train the model. The factor tables also include each user's or song's index and training ``plays``."""
        user_factors, song_factors = factorize(ratings.cells, settings, shared_cache)
        return cls(
            ratings.dictionaries.users.join(
                user_factors.withColumnRenamed("id", "user_idx"), "user_idx"
            ),
            ratings.dictionaries.songs.join(
                song_factors.withColumnRenamed("id", "song_idx"), "song_idx"
            ),
            settings.rank,
        )

    def top_songs(
        self, k: int = LIST_LENGTH, heard: DataFrame | None = None
    ) -> DataFrame:
        """Return the exact top ``k`` songs per user as ``user_id``, ``rec_rank``, ``song`` and ``score``.

        The (``user_id``, ``song``) pairs in ``heard`` are excluded. Ties are broken by lowest ``song_idx``. Rows whose
        features are not a finite vector of size ``rank`` are ignored.
        """
        user_vectors = filter_valid_factors(self.users, self.rank).selectExpr(
            "user_id AS query", "features AS vector"
        )
        song_vectors = filter_valid_factors(self.songs, self.rank).selectExpr(
            "song_idx AS item", "features AS vector", "song"
        )
        song_lookup = song_vectors.select("item", "song")
        excluded_pairs = None
        if heard is not None:
            excluded_pairs = lookup_join(
                heard.selectExpr("user_id AS query", "song").distinct(),
                song_lookup,
                "song",
            ).drop("song")
        top_items = lookup_join(
            best_items(user_vectors, song_vectors.drop("song"), k, excluded_pairs),
            song_lookup,
            "item",
        )
        return top_items.selectExpr(
            "query AS user_id", "rank AS rec_rank", "song", "score"
        )

    def save(self, path: str) -> DataFrame:
        """Save a fitted model, overwriting user and song factors together, and return the saved rows."""
        users = self.users.selectExpr(
            "'user' AS kind", "user_id AS label", "plays", "features", "user_idx AS idx"
        )
        songs = self.songs.selectExpr(
            "'song' AS kind", "song AS label", "plays", "features", "song_idx AS idx"
        )
        table = ServedTable(users.sparkSession, path)
        table.replace(users.unionByName(songs))
        return table.read()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by ``save``."""
        factors = ServedTable(spark, path).read()
        rank_row = factors.select(size("features")).first()
        return cls(
            factors.filter("kind = 'user'").selectExpr(
                "idx AS user_idx", "label AS user_id", "plays", "features"
            ),
            factors.filter("kind = 'song'").selectExpr(
                "idx AS song_idx", "label AS song", "plays", "features"
            ),
            rank_row[0] if rank_row else RANK,
        )


def filter_valid_factors(factors: DataFrame, rank: int = RANK) -> DataFrame:
    """Return the rows whose features are a finite vector of size ``rank``."""
    return factors.filter(is_vector("features", rank))


def compute_gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix (sum of outer products) of ``features``. Only one aggregated row is collected."""
    row_indices, col_indices = np.triu_indices(rank)
    sum_exprs = [
        f"coalesce(sum(double(features[{i}]) * features[{j}]), 0D)"
        for i, j in zip(row_indices, col_indices)
    ]
    gram = np.empty((rank, rank))
    gram[row_indices, col_indices] = gram[col_indices, row_indices] = (
        factors.selectExpr(*sum_exprs).first()
    )
    return gram


def normalize_user_factors(user_factors: DataFrame, rank: int = RANK) -> DataFrame:
    """L2-normalize user factors into ``vector`` to remove the effect of listening volume. Zero vectors are dropped."""
    nonzero_factors = (
        filter_valid_factors(user_factors, rank)
        .withColumn("length", norm("features"))
        .filter("length > 0")
    )
    return nonzero_factors.select(
        "user_idx", "user_id", scaled("features", col("length")).alias("vector")
    )
