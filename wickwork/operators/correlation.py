"""Find co-moving symbols from the pairwise correlation of their daily returns.

Bars are first reduced to one short return vector per symbol. Symbols are hashed into blocks of
bounded size, and each task correlates a pair of blocks (a tile) with a few matrix products. Symbol
pairs are never materialised as rows: a task emits only each symbol's top peers, or one edge per
symbol. The result is exact, and the computation is quadratic in the number of symbols, not bars.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import price_ticks
from wickwork.operators.components import find_connected_components
from wickwork.operators.series import TRADING_DAY_SLICING
from wickwork.session import (
    truncate_lineage,
    prepare_join_side,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

MIN_SHARED_DAYS = 10
SYMBOLS_PER_BLOCK = 1_000

# Correlations that are equal to this many decimal places are treated as ties.
_TIE_DECIMALS = 9


def build_return_series(clean_bars: DataFrame) -> DataFrame:
    """Build one row per symbol with its daily median close's ``returns`` and their ``days``."""
    median_close = F.col("level")
    dated_return = F.struct(F.unix_date("bar_date").alias("day"), "change")
    return (
        clean_bars.groupBy(*TRADING_DAY_SLICING.keys)
        .agg(F.median(price_ticks(F.col("close"))).alias("level"))
        .withColumn(
            "change",
            median_close / F.lag(median_close).over(TRADING_DAY_SLICING.across) - 1,
        )
        .groupBy("symbol")
        .agg(
            F.collect_list(F.when(F.isnotnull("change"), dated_return)).alias("series")
        )
        .selectExpr("symbol", "series.day AS days", "series.change AS returns")
    )


def find_most_correlated_peers(
    series: DataFrame, n: int = 3, block_symbols: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Find each symbol's ``n`` most correlated peers, breaking ties by ascending peer symbol."""

    def find_tile_peers(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = _split_tile(tile)
        shared_days, correlation = _correlate(left, right)
        top_peers = [_select_top_peers(left, right, shared_days, correlation, n)]
        if left is not right:
            top_peers.append(
                _select_top_peers(right, left, shared_days.T, correlation.T, n)
            )
        return pd.concat(top_peers)

    schema = (
        "symbol STRING, peer STRING, n_days BIGINT, correlation DOUBLE, score DOUBLE"
    )
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("score"), "peer")
    return (
        _apply_to_tiles(
            truncate_lineage(series), block_symbols, find_tile_peers, schema
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= n)
        .select("symbol", "place", "peer", "n_days", "correlation")
    )


def find_comovement_groups(
    series: DataFrame,
    min_correlation: float = 0.8,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group symbols into components connected by correlations of at least ``min_correlation``."""

    def find_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = _split_tile(tile)
        _, correlation = _correlate(left, right)
        rows, columns = np.nonzero(correlation >= min_correlation)
        roots = _find_component_roots(
            len(tile), left.index.values[rows], right.index.values[columns]
        )
        symbols = tile["symbol"].to_numpy()
        edges = pd.DataFrame({"symbol": symbols, "peer": symbols[roots]})
        return edges[edges["symbol"] != edges["peer"]]

    series = truncate_lineage(series)
    edges = _apply_to_tiles(
        series, block_symbols, find_tile_edges, "symbol STRING, peer STRING"
    )
    members = series.join(
        find_connected_components(edges).withColumnRenamed("node", "symbol"),
        "symbol",
        "left",
    ).select("symbol", F.coalesce("root", "symbol").alias("group_symbol"))
    sizes = prepare_join_side(
        members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    )
    return members.join(sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def _apply_to_tiles(
    series: DataFrame,
    block_symbols: int,
    tile_func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to each block of symbols and to each pair of distinct blocks."""
    eligible = series.where(F.size("days") >= MIN_SHARED_DAYS)
    n_blocks = max(1, math.ceil(eligible.count() / block_symbols))
    # Tiles are small but compute-heavy, so base the parallelism on tile count, not data size.
    n_partitions = min(
        n_blocks**2, 4 * series.sparkSession.sparkContext.defaultParallelism
    )
    return (
        eligible.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn(
            "tile",
            F.least("block", "facing") * n_blocks + F.greatest("block", "facing"),
        )
        .repartition(n_partitions, "tile")
        .groupBy("tile")
        .applyInPandas(tile_func, schema)
    )


def _split_tile(tile: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a tile's two blocks sorted by symbol, or the same object twice if it has only one."""
    blocks = [block for _, block in tile.sort_values("symbol").groupby("block")]
    return blocks[0], blocks[-1]


def _correlate(
    left: pd.DataFrame, right: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared-day counts and the Pearson correlation over those days (NaN if undefined)."""
    calendar = np.unique(np.concatenate([*left["days"], *right["days"]]))
    left_mask, left_values, left_ranks = _align_to_calendar(left, calendar)
    right_mask, right_values, right_ranks = _align_to_calendar(right, calendar)
    shared_days = left_mask @ right_mask.T

    def scaled_variance(
        values: np.ndarray, other_mask: np.ndarray, n_days: np.ndarray
    ) -> np.ndarray:
        return n_days * (values**2 @ other_mask.T) - (values @ other_mask.T) ** 2

    # Ranks are small integers, so their variance is exactly 0 where a series is constant.
    is_defined = (
        (shared_days >= MIN_SHARED_DAYS)
        & (scaled_variance(left_ranks, right_mask, shared_days) > 0)
        & (scaled_variance(right_ranks, left_mask, shared_days.T).T > 0)
    )
    if left is right:
        np.fill_diagonal(is_defined, False)
    scaled_covariance = shared_days * (left_values @ right_values.T)
    scaled_covariance -= (left_values @ right_mask.T) * (left_mask @ right_values.T)
    variance_product = (
        scaled_variance(left_values, right_mask, shared_days)
        * scaled_variance(right_values, left_mask, shared_days.T).T
    )
    variance_product[~is_defined | (variance_product <= 0)] = np.nan
    return shared_days.astype(np.int64), np.clip(
        scaled_covariance / np.sqrt(variance_product), -1, 1
    )


def _align_to_calendar(block: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build symbol-by-day matrices of presence, centred returns and ranks; 0 on missing days."""
    matrices = np.zeros((3, len(block), len(calendar)))
    for row, (days, returns) in enumerate(
        zip(block["days"], block["returns"], strict=True)
    ):
        columns = np.searchsorted(calendar, days)
        matrices[0, row, columns] = 1
        matrices[1, row, columns] = returns - np.median(returns)
        matrices[2, row, columns] = np.unique(returns, return_inverse=True)[1]
    return matrices


def _select_top_peers(
    block: pd.DataFrame,
    peer_block: pd.DataFrame,
    shared_days: np.ndarray,
    correlation: np.ndarray,
    n: int,
) -> pd.DataFrame:
    score = np.round(correlation, _TIE_DECIMALS)
    top_indices = np.argsort(-score, axis=1, kind="stable")[:, :n]
    rows = np.repeat(np.arange(len(block)), top_indices.shape[1])
    columns = top_indices.ravel()
    return pd.DataFrame(
        {
            "symbol": block["symbol"].to_numpy()[rows],
            "peer": peer_block["symbol"].to_numpy()[columns],
            "n_days": shared_days[rows, columns],
            "correlation": correlation[rows, columns],
            "score": score[rows, columns],
        }
    ).dropna()


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component within a tile."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        min_roots = np.minimum(roots[src], roots[dst])
        np.minimum.at(roots, src, min_roots)
        np.minimum.at(roots, dst, min_roots)
        roots = roots[roots]
    return roots
