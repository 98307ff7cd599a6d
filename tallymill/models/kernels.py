"""NumPy kernels for linear algebra that Spark lacks, applied to each task's Arrow batches.

A factor vector is a ridge regression of one entity's (user's or movie's) ratings on the vectors of
its partners, the entities on the other side of those ratings. The sufficient statistics are the
*moments*: the sum of ``z z'`` over the ratings, where ``z`` is the partner's vector followed by the
rating and a 1. Moments are additive, so a popular movie's ratings can span any number of tasks.

Sorting and padding the ratings costs more than computing the moments and does not depend on the
vectors. It is done once per *bundle* (all ratings of a set of users) and reused across iterations.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialise this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The upper triangle of the moments is packed as bytes, which are shuffled without deserialisation.
MOMENTS_SCHEMA = "entity_id bigint, moments binary"
# The last two columns are the row's contribution to the cost, set only when fitted from moments.
FITTED_SCHEMA = (
    "entity_id bigint, n_ratings bigint, factors array<double>, "
    "explained_squares double, squared_lengths double"
)
FITTED_OR_MOMENTS_SCHEMA = f"{FITTED_SCHEMA}, moments binary"
BUNDLES_SCHEMA = "bundle binary"
MATCHES_SCHEMA = "query_id bigint, place int, item_id bigint, score double"

ROWS_PER_OUTPUT_BATCH = 512
# A bundle is flushed at a user boundary once it reaches either threshold.
PAIRS_PER_BUNDLE = 1_000_000
USERS_PER_BUNDLE = 50_000
# Batch sizes that keep the working set in the CPU cache.
PAIRS_PER_BATCH = 4096
HISTORIES_PER_BATCH = 8192
QUERIES_AT_ONCE = 64
ITEMS_AT_ONCE = 4096
# Bucket lengths start at 0 and grow by about 10% each to limit padding overhead.
PADDED_LENGTHS = np.unique((1.1 ** np.arange(-1, 250)).astype(np.int64))
_EMPTY_MOMENTS_BATCH = pa.record_batch({"moments": pa.array([], pa.binary())})

# Sorted ids and a matrix with one vector per row. A plain tuple because it is broadcast.
Vectors = tuple[np.ndarray, np.ndarray]
# Output of ``_arranged``: rating counts per entity, distinct rating values and padded batches.
_GroupedRatings = tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, ...]]]


class _Ratings(NamedTuple):
    """Parallel arrays of each pair's entity index, partner index, rating count and mean rating."""

    owners: np.ndarray
    partners: np.ndarray
    copies: np.ndarray
    values: np.ndarray


def read_sorted_vectors(
    ids: pa.ChunkedArray, vectors: pa.ChunkedArray, length: int
) -> Vectors:
    """Convert Arrow id and vector columns to NumPy arrays sorted by id."""
    order = np.argsort(ids.to_numpy())
    return ids.to_numpy()[order], _to_matrix(vectors.combine_chunks(), length)[order]


def bundle_users(pairs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack pairs pre-sorted by user into bundles, one per row, without splitting a user."""
    buffer, n_pairs, n_users = [], 0, 0
    for batch in filter(len, pairs):
        ids = batch["user_id"].to_numpy()
        previous_id = buffer[-1]["user_id"][-1].as_py() if buffer else ids[0]
        starts = np.flatnonzero(ids != np.append(previous_id, ids[:-1]))
        if len(starts) and (n_pairs >= PAIRS_PER_BUNDLE or n_users >= USERS_PER_BUNDLE):
            yield _build_bundle(pa.concat_batches([*buffer, batch[: starts[0]]]))
            batch = batch[starts[0] :]
            buffer = []
            n_pairs = 0
            n_users = 0
        buffer.append(batch)
        n_pairs = n_pairs + len(batch)
        n_users = n_users + len(starts)
    if buffer:
        yield _build_bundle(pa.concat_batches(buffer))


def fit_users(
    bundles: Iterable[pa.RecordBatch], movies: Vectors, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Fit the factors of each user in ``bundles``, holding the movie factors fixed."""
    movie_ids, movie_factors = movies
    for user_ids, rated_ids, by_user, _ in _deserialize_bundles(bundles):
        factors = _solve_user_vectors(
            by_user, movie_factors[_find_row_indices(rated_ids, movie_ids)], penalty
        )
        n_ratings = by_user[0]
        null_costs = pa.nulls(len(user_ids), pa.float64())
        yield _build_fitted_batch(user_ids, n_ratings, factors, null_costs, null_costs)


def movie_moments_after_fitting_users(
    bundles: Iterable[pa.RecordBatch], movies: Vectors, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Fit the partition's users and yield only the resulting partial moments for each movie."""
    movie_ids, movie_factors = movies
    upper_idx, _ = _upper_triangle_indices(movie_factors.shape[1])
    totals = np.zeros((len(movie_ids), len(upper_idx)))
    for _, rated_ids, by_user, by_movie in _deserialize_bundles(bundles):
        rows = _find_row_indices(rated_ids, movie_ids)
        user_factors = _solve_user_vectors(by_user, movie_factors[rows], penalty)
        for movie_idx, moments in _compute_moments(by_movie, user_factors):
            totals[rows[movie_idx]] += moments
    yield from _iter_moment_batches(movie_ids, totals)


def fit_block(
    histories: pa.Table, partners: pa.Table, n_factors: int, penalty: float
) -> pa.Table:
    """Return factors for complete histories (``is_whole``) and partial ``moments`` for the rest."""
    partner_ids, factors = read_sorted_vectors(
        partners["entity_id"], partners["factors"], n_factors
    )
    upper_idx, unpack_idx = _upper_triangle_indices(n_factors)
    results = []
    for batch in histories.to_batches(HISTORIES_PER_BATCH):
        ids = batch["entity_id"].to_numpy()
        is_complete = np.asarray(batch["is_whole"])
        totals = np.zeros((len(batch), len(upper_idx)))
        for entity_idx, moments in _compute_moments(
            _arranged(_flatten_histories(batch, partner_ids)), factors
        ):
            totals[entity_idx] = moments
        results.append(
            _fit_with_cost(
                ids[is_complete], totals[is_complete].take(unpack_idx, axis=1), penalty
            )
        )
        results.extend(_iter_moment_batches(ids[~is_complete], totals[~is_complete]))
    return pa.concat_tables(
        map(pa.table, [*results, _EMPTY_MOMENTS_BATCH]), promote_options="default"
    )


def fit_from_moments(
    partials: Iterable[pa.RecordBatch], n_factors: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Sum partial moments pre-sorted by ``entity_id`` and fit each entity.

    The last entity in a batch may continue in the next, so its running sum is carried over.
    """
    upper_idx, unpack_idx = _upper_triangle_indices(n_factors)
    ids = np.empty(0, np.int64)
    sums = np.empty((0, len(upper_idx)))
    for batch in partials:
        batch_ids = np.concatenate([ids[-1:], batch["entity_id"].to_numpy()])
        moments = np.frombuffer(
            b"".join([sums[-1:].tobytes(), *batch["moments"].to_pylist()])
        )
        ids, starts = np.unique(batch_ids, return_index=True)
        sums = np.add.reduceat(moments.reshape(len(batch_ids), len(upper_idx)), starts)
        if len(ids) > 1:
            yield _fit_with_cost(ids[:-1], sums[:-1].take(unpack_idx, axis=1), penalty)
    if len(ids):
        yield _fit_with_cost(ids[-1:], sums[-1:].take(unpack_idx, axis=1), penalty)


def find_top_k_matches(
    queries: Iterable[pa.RecordBatch], items: Vectors, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` items by dot product for each query, skipping its ``excluded`` items."""
    item_ids, item_vectors = items
    for batch in queries:
        vectors = _to_matrix(batch["vector"], item_vectors.shape[1])
        excluded = batch["excluded"]
        top_idx = np.empty((len(batch), k), np.int64)
        scores = np.empty((len(batch), k))
        for start in range(0, len(batch), QUERIES_AT_ONCE):
            rows = slice(start, start + QUERIES_AT_ONCE)
            top_idx[rows], scores[rows] = _find_top_k_items(
                vectors[rows], excluded[rows], items, k
            )
        query_idx, ranks = np.nonzero(scores > -np.inf)
        yield pa.record_batch(
            {
                "query_id": batch["query_id"].to_numpy()[query_idx],
                "place": (ranks + 1).astype(np.int32),
                "item_id": item_ids[top_idx[query_idx, ranks]],
                "score": scores[query_idx, ranks],
            }
        )


def _find_top_k_items(
    queries: np.ndarray, excluded: pa.ListArray, items: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score chunks of items in id order, maintaining a running top ``k`` for each query."""
    item_ids, item_vectors = items
    excluded_rows = np.repeat(
        np.arange(len(queries)), excluded.value_lengths().fill_null(0)
    )
    excluded_cols = np.searchsorted(item_ids, excluded.flatten().to_numpy())
    top_idx = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), -np.inf)
    for start in range(0, len(item_ids), ITEMS_AT_ONCE):
        chunk_scores = queries @ item_vectors[start : start + ITEMS_AT_ONCE].T
        in_chunk = (start <= excluded_cols) & (excluded_cols < start + ITEMS_AT_ONCE)
        chunk_scores[excluded_rows[in_chunk], excluded_cols[in_chunk] - start] = -np.inf
        indices, values = _take_top_k(chunk_scores, k, above=scores[:, -1])
        top_idx = np.hstack([top_idx, start + indices])
        scores = np.hstack([scores, values])
        order = np.argsort(-scores, kind="stable")[:, :k]
        top_idx = np.take_along_axis(top_idx, order, 1)
        scores = np.take_along_axis(scores, order, 1)
    return top_idx, scores


def _take_top_k(
    scores: np.ndarray, k: int, above: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``k`` scores; ties go to the lowest index.

    Stops early once no row has a score left over its threshold in ``above``, leaving the remaining
    values at ``-inf``. Modifies ``scores`` in place.
    """
    rows = np.arange(len(scores))
    indices = np.zeros((len(rows), k), np.int64)
    values = np.full((len(rows), k), -np.inf)
    for rank in range(k):
        indices[:, rank] = max_idx = scores.argmax(axis=1)
        values[:, rank] = scores[rows, max_idx]
        scores[rows, max_idx] = -np.inf
        if (values[:, rank] <= above).all():
            break
    return indices, values


def _build_bundle(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise the user ids, movie ids, and ratings grouped by user and by movie into one row.

    Duplicate (user, movie) pairs are aggregated into a count and a mean rating.
    """
    user_ids, user_idx = _dictionary_encode(pairs["user_id"])
    movie_ids, movie_idx = _dictionary_encode(pairs["movie_id"])
    pair_keys, pair_idx = np.unique(
        user_idx.astype(np.int64) * len(movie_ids) + movie_idx, return_inverse=True
    )
    user_idx, movie_idx = np.divmod(pair_keys, len(movie_ids))
    weights = pairs["n"].to_numpy()
    counts = np.bincount(pair_idx, weights)
    mean_ratings = np.bincount(pair_idx, weights * pairs["rating"].to_numpy()) / counts
    by_user = _arranged(_Ratings(user_idx, movie_idx, counts, mean_ratings))
    by_movie = _arranged(_Ratings(movie_idx, user_idx, counts, mean_ratings))
    bundle = pickle.dumps((user_ids, movie_ids, by_user, by_movie))
    return pa.record_batch({"bundle": pa.array([bundle], pa.binary())})


def _deserialize_bundles(
    bundles: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, _GroupedRatings, _GroupedRatings]]:
    return (
        pickle.loads(bundle.as_buffer())
        for batch in bundles
        for bundle in batch["bundle"]
    )


def _dictionary_encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each row's index into them."""
    encoded = column.dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _find_row_indices(lookup_ids: np.ndarray, sorted_ids: np.ndarray) -> np.ndarray:
    rows = np.searchsorted(sorted_ids, lookup_ids)
    if (rows == len(sorted_ids)).any() or (sorted_ids[rows] != lookup_ids).any():
        raise ValueError(
            "the ratings hold a user or a movie that the fit has no vector for"
        )
    return rows


def _flatten_histories(batch: pa.RecordBatch, partner_ids: np.ndarray) -> _Ratings:
    rated_ids, rated_idx = _dictionary_encode(batch["partner_id"].flatten())
    return _Ratings(
        np.repeat(np.arange(len(batch)), batch["partner_id"].value_lengths()),
        _find_row_indices(rated_ids, partner_ids)[rated_idx],
        batch["n"].flatten().to_numpy(),
        batch["rating"].flatten().to_numpy(),
    )


def _arranged(ratings: _Ratings) -> _GroupedRatings:
    """Bucket entities by pair count and pad them to a common length, so that each batch can be
    multiplied or solved in one vectorised call.

    A batch holds its entity indices; the 1-based partner index and dictionary-encoded rating per
    entity and pair; and the flat indices of pairs whose weight is not 1, with the square roots of
    those weights. Padding uses partner 0 and rating 0.
    """
    order = np.argsort(_downcast_indices(ratings.owners), kind="stable")
    levels, codes = _dictionary_encode(pa.array(np.append(0.0, ratings.values[order])))
    partner_idx = _downcast_indices(np.append(0, ratings.partners[order] + 1))
    codes = _downcast_indices(codes)
    counts = np.append(1, ratings.copies[order])
    sizes = np.bincount(ratings.owners)
    starts = np.cumsum(sizes) - sizes + 1
    padded_lengths = PADDED_LENGTHS[np.searchsorted(PADDED_LENGTHS, sizes)]
    batches = []
    for length in np.unique(padded_lengths[sizes > 0]):
        bucket = np.flatnonzero(padded_lengths == length)
        offsets = np.arange(length)
        batch_size = max(1, PAIRS_PER_BATCH // length)
        for start in range(0, len(bucket), batch_size):
            entity_idx = bucket[start : start + batch_size]
            pair_idx = (starts[entity_idx, None] + offsets) * (
                offsets < sizes[entity_idx, None]
            )
            weights = counts[pair_idx.ravel()]
            weighted_idx = np.flatnonzero(weights != 1)
            batches.append(
                (
                    entity_idx,
                    partner_idx[pair_idx],
                    codes[pair_idx],
                    weighted_idx,
                    np.sqrt(weights[weighted_idx]),
                )
            )
    return np.bincount(ratings.owners, ratings.copies), levels, batches


def _downcast_indices(indices: np.ndarray) -> np.ndarray:
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


def _iter_design_matrices(
    ratings: _GroupedRatings, partner_factors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's entity indices and ``z[entity, pair]``, scaled by ``sqrt(weight)``."""
    _, levels, batches = ratings
    augmented = np.ones((len(partner_factors) + 1, partner_factors.shape[1] + 2))
    augmented[0], augmented[1:, :-2] = 0, partner_factors
    for entity_idx, partner_idx, codes, weighted_idx, sqrt_weights in batches:
        z = augmented.take(partner_idx, axis=0)
        z[..., -2] = levels.take(codes)
        z.reshape(partner_idx.size, -1)[weighted_idx] *= sqrt_weights[:, None]
        yield entity_idx, z


def _compute_moments(
    ratings: _GroupedRatings, partner_factors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    upper_idx, _ = _upper_triangle_indices(partner_factors.shape[1])
    for entity_idx, z in _iter_design_matrices(ratings, partner_factors):
        yield entity_idx, (_batch_transpose(z) @ z).reshape(len(z), -1).take(
            upper_idx, axis=1
        )


def _solve_user_vectors(
    ratings: _GroupedRatings, movie_factors: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve each user's ridge regression, in the smaller dual form if factors outnumber pairs."""
    n_ratings, _, _ = ratings
    penalties = penalty * n_ratings
    vectors = np.empty((len(penalties), movie_factors.shape[1], 1))
    for user_idx, z in _iter_design_matrices(ratings, movie_factors):
        x, y = z[..., :-2], z[..., -2:-1]
        if x.shape[1] < x.shape[2]:
            vectors[user_idx] = _batch_transpose(x) @ _solve_ridge(
                x @ _batch_transpose(x), y, penalties[user_idx]
            )
        else:
            products = _batch_transpose(x) @ z
            vectors[user_idx] = _solve_ridge(
                products[..., :-2], products[..., -2:-1], penalties[user_idx]
            )
    return vectors[..., 0]


def _solve_ridge(
    grams: np.ndarray, rhs: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    grams = grams.copy()
    np.einsum("nii->ni", grams)[...] += penalties[:, None]
    return np.linalg.solve(grams, rhs)


def _fit_with_cost(
    ids: np.ndarray, moments: np.ndarray, penalty: float
) -> pa.RecordBatch:
    """Solve for each entity's factors and compute its cost terms: the explained sum of squares,
    and the squared norms of the user and movie vectors summed over its ratings.
    """
    grams = moments[:, :-2, :-2]
    rhs = moments[:, :-2, -2]
    n_ratings = moments[:, -1, -1]
    factors = _solve_ridge(grams, rhs[..., None], penalty * n_ratings)[..., 0]
    entity_squared_norms = n_ratings * (factors**2).sum(axis=1)
    explained = (factors * rhs).sum(axis=1) + penalty * entity_squared_norms
    squared_norms = np.trace(grams, axis1=1, axis2=2) + entity_squared_norms
    return _build_fitted_batch(
        ids, n_ratings, factors, pa.array(explained), pa.array(squared_norms)
    )


def _build_fitted_batch(
    ids: np.ndarray,
    n_ratings: np.ndarray,
    factors: np.ndarray,
    explained: pa.Array,
    squared_norms: pa.Array,
) -> pa.RecordBatch:
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * factors.shape[1]
    return pa.record_batch(
        {
            "entity_id": ids,
            "n_ratings": np.rint(n_ratings).astype(np.int64),
            "factors": pa.ListArray.from_arrays(offsets, factors.ravel()),
            "explained_squares": explained,
            "squared_lengths": squared_norms,
        }
    )


def _iter_moment_batches(
    ids: np.ndarray, totals: np.ndarray
) -> Iterator[pa.RecordBatch]:
    rated_idx = np.flatnonzero(totals[:, -1])
    for start in range(0, len(rated_idx), ROWS_PER_OUTPUT_BATCH):
        rows = rated_idx[start : start + ROWS_PER_OUTPUT_BATCH]
        moments = [totals[row].tobytes() for row in rows]
        yield pa.record_batch(
            {"entity_id": ids[rows], "moments": pa.array(moments, pa.binary())}
        )


def _upper_triangle_indices(n_factors: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices to pack a symmetric moment matrix into its upper triangle and to unpack it."""
    size = n_factors + 2
    rows, columns = np.triu_indices(size)
    unpack_idx = np.empty((size, size), np.intp)
    unpack_idx[rows, columns] = unpack_idx[columns, rows] = np.arange(len(rows))
    return rows * size + columns, unpack_idx


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.transpose(0, 2, 1)


def _to_matrix(lists: pa.ListArray, length: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), length)
