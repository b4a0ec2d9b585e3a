"""List ranking on cycles, by pointer jumping (Wyllie, 1979)."""

from functools import reduce

from pyspark.sql import DataFrame

from rollbook.sources.scratch import snapshot

# Number of spans concatenated in each pass.
_POINTER_JUMPS = 4


def rank_cycles(links: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``cycle`` (the minimum id) and ``position`` relative to that id.

    Each row of ``links`` has an ``id``, the ``previous`` id in its cycle, and an upper ``bound`` on
    the cycle length that is constant within the cycle. Each row tracks the minimum id in a span of
    predecessors and a pointer to the end of that span, and merges in the state at the pointer until
    the span covers the bound. Every id is looked up exactly once per join, so there are no hot keys.
    """
    state = links.selectExpr(
        "id", "bound", "previous", "struct(id AS cycle, 0L AS position) AS low"
    )
    span, ranked_dfs = 1, []
    while True:
        checkpoint = snapshot(state, "stretches", longest="max(bound)")
        ranked_dfs.append(
            checkpoint.table.filter(f"bound <= {span}").select("id", "low.*")
        )
        if (checkpoint.measures["longest"] or 0) <= span:
            return reduce(DataFrame.union, ranked_dfs)
        state = checkpoint.table.filter(f"bound > {span}")
        predecessors = state.selectExpr(
            "id AS previous", "previous AS further", "low AS other"
        )
        for jump in range(1, _POINTER_JUMPS):
            candidate = f"struct(other.cycle AS cycle, other.position + {jump * span}L AS position)"
            state = state.join(predecessors, "previous").selectExpr(
                "id", "bound", "further AS previous", f"least(low, {candidate}) AS low"
            )
        span *= _POINTER_JUMPS
