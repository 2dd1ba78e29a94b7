"""Ranking places by what flows through them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def rank_hubs(flows: DataFrame, group: str, origin: str, target: str, amount: str, damping: float = 0.85) -> DataFrame:
    """The score of each place of a group: (``group``, ``zone_id``, ``score``).

    A place passes its score on in proportion to the flows that leave it, and
    evenly to all places if none does; of each score, ``1 - damping`` is spread
    evenly. ``flows`` holds one row for each group and pair of places, so a
    group is as small as the square of its places, however many trips there were.
    """

    def scores(pairs: pd.DataFrame) -> pd.DataFrame:
        places = np.unique(pairs[[origin, target]].to_numpy())
        n = len(places)
        shares = np.zeros((n, n))
        at = np.searchsorted(places, pairs[origin]), np.searchsorted(places, pairs[target])
        np.add.at(shares, at, pairs[amount].to_numpy(float))
        leaving = shares.sum(axis=1, keepdims=True)
        shares = np.where(leaving > 0, shares / np.where(leaving > 0, leaving, 1), 1 / n)
        score, change = np.full(n, 1 / n), 1.0
        # What is still missing is at most damping / (1 - damping) times the last change.
        while change * damping > 1e-12 * (1 - damping):
            last, score = score, (1 - damping) / n + damping * score @ shares
            change = np.abs(score - last).sum()
        return pd.DataFrame({group: pairs[group].iloc[0], "zone_id": places, "score": score / score.sum()})

    return flows.groupBy(group).applyInPandas(scores, f"{group} string, zone_id long, score double")
