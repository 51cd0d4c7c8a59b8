"""Drop re-delivered messages of a stream by the offsets seen so far.

A partition's offsets are nearly gapless, so the ones seen are kept as a few
ranges: the state stays small however long the stream runs, no message has to
arrive within a time, and none is taken for a repeat that is not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def add_offsets(starts: np.ndarray, ends: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges (ends exclusive) with the single offsets ``new`` added."""
    first = np.concatenate([starts, new])
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.concatenate([ends, new + 1])[order]
    reach = np.maximum.accumulate(last)
    begins = np.r_[True, first[1:] > reach[:-1]]
    return first[begins], reach[np.r_[begins[1:], True]]


def unseen(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which of ``offsets`` lie in no range."""
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at < 0) | (offsets >= np.r_[ends, 0][at])


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each (``msg_partition``, ``msg_offset``) of a streaming frame once, the first delivery."""
    def new_only(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in state.get) if state.exists else (np.empty(0, np.int64),) * 2
        for frame in frames:
            frame = frame.drop_duplicates("msg_offset")
            frame = frame[unseen(starts, ends, frame["msg_offset"].to_numpy(np.int64))]
            starts, ends = add_offsets(starts, ends, frame["msg_offset"].to_numpy(np.int64))
            yield frame
        state.update((starts.tolist(), ends.tolist()))

    return messages.groupBy("msg_partition").applyInPandasWithState(
        new_only, messages.schema, "starts array<bigint>, ends array<bigint>", "append",
        GroupStateTimeout.NoTimeout)
