"""Reusable DataFrame transforms shared by the jobs."""

from quotaflow.operators.dedup import keep_first
from quotaflow.operators.ranking import dense_rank_by_value, top_n_per_group

__all__ = ["keep_first", "dense_rank_by_value", "top_n_per_group"]
