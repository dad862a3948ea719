"""Alerts for symbols whose price has moved by a given percentage since their last alert.

Each alert sets the anchor price for the next, so a symbol's messages must be processed in order.
Only a message that advances its symbol's latest time can trigger an alert, and a message that is
stale within any subset of the stream is stale overall. Each task therefore drops duplicates,
corrections and late bars locally before the shuffle, which limits skew from high-volume symbols.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wickwork.functions.clock import epoch_micros, epoch_millis, from_epoch_millis
from wickwork.functions.numbers import TICKS_PER_UNIT, direction
from wickwork.operators.messages import decode_messages
from wickwork.session import register_pickle_by_value
from wickwork.streaming.runner import StreamSettings, start_parquet_append

register_pickle_by_value(__name__)

ALERT_SCHEMA = "symbol STRING, time TIMESTAMP_NTZ, close DOUBLE, anchor_close DOUBLE, direction STRING"

_INITIAL_LOOKAHEAD = 64
_ARRIVAL_ORDER = ["broker_micros", "topic_partition", "topic_offset"]


def stream_alerts(
    messages: DataFrame, output_dir: str, settings: StreamSettings, percent: float = 2
) -> StreamingQuery:
    """Append an alert to ``output_dir`` when a close moves ``percent`` or more from its anchor.

    Batches must arrive in ``broker_time`` order; row order within a batch doesn't matter.
    """
    threshold = Fraction(str(percent)) / 100

    def detect_symbol_alerts(
        key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_quotes = _drop_stale_quotes(pd.concat(pdf_iter, ignore_index=True))
        if state.exists:
            max_time_millis, anchor = state.get
            new_quotes = new_quotes[new_quotes["time_millis"] > max_time_millis]
        else:
            anchor = float(new_quotes["close"].iloc[0])
        if new_quotes.empty:
            return
        alerts = new_quotes.iloc[
            _find_threshold_crossings(new_quotes["close"].to_numpy(), anchor, threshold)
        ]
        anchors = np.append(anchor, alerts["close"])
        state.update((int(new_quotes["time_millis"].iloc[-1]), float(anchors[-1])))
        yield alerts[["time_millis", "close"]].assign(
            anchor_close=anchors[:-1], symbol=key[0]
        )

    quotes = (
        decode_messages(messages, ["symbol", "time", "close"])
        .where("symbol IS NOT NULL AND time IS NOT NULL AND close > 0")
        .select(
            "symbol",
            "close",
            epoch_millis(F.col("time")).alias("time_millis"),
            epoch_micros(F.col("broker_time")).alias("broker_micros"),
            "topic_partition",
            "topic_offset",
        )
    )
    alerts = (
        quotes.mapInPandas(
            lambda pdf_iter: map(_drop_stale_quotes, pdf_iter), quotes.schema
        )
        .groupBy("symbol")
        .applyInPandasWithState(
            detect_symbol_alerts,
            outputStructType="time_millis BIGINT, close DOUBLE, anchor_close DOUBLE, symbol STRING",
            stateStructType="time_millis BIGINT, anchor DOUBLE",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .select(
            "symbol",
            from_epoch_millis(F.col("time_millis")).alias("time"),
            "close",
            "anchor_close",
            direction(F.col("close") - F.col("anchor_close")).alias("direction"),
        )
    )
    return start_parquet_append(alerts, output_dir, settings)


def _drop_stale_quotes(quotes: pd.DataFrame) -> pd.DataFrame:
    """Return the quotes that advance their symbol's latest time, in arrival order."""
    sorted_quotes = quotes.sort_values(_ARRIVAL_ORDER)
    running_max = sorted_quotes.groupby("symbol")["time_millis"].cummax()
    return sorted_quotes[sorted_quotes["time_millis"] == running_max].drop_duplicates(
        ["symbol", "time_millis"]
    )


def _find_threshold_crossings(
    closes: np.ndarray, anchor: float, threshold: Fraction
) -> list[int]:
    """Return the indices of closes that trigger an alert, comparing exactly in integer ticks.

    The lookahead window doubles whenever it contains no crossing, which keeps the search linear.
    """
    ticks = np.rint(np.append(anchor, closes).astype(np.longdouble) * TICKS_PER_UNIT)
    anchor_indices = [0]
    start = 1
    lookahead = _INITIAL_LOOKAHEAD
    while start < len(ticks):
        anchor_ticks = ticks[anchor_indices[-1]]
        min_move = np.longdouble(math.ceil(int(anchor_ticks) * threshold))
        crossings = np.flatnonzero(
            abs(ticks[start : start + lookahead] - anchor_ticks) >= min_move
        )
        if len(crossings):
            anchor_indices.append(start + crossings[0])
            start = anchor_indices[-1] + 1
            lookahead = _INITIAL_LOOKAHEAD
        else:
            start = start + lookahead
            lookahead = 2 * lookahead
    return [index - 1 for index in anchor_indices[1:]]
