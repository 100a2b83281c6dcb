"""Pivotal dependent rounding (Deville and Tillé, 1998) of weighted items, using only DataFrames.

Each pivot step takes two items with fractional probabilities and randomly transfers mass between
them until one is rounded up or down, preserving each item's expected mass and their total. The
other item remains unresolved and is paired with the next one. The steps run as a tree aggregation:
each node processes a few items and passes its one unresolved item to its parent, so a group of any
size is spread across many tasks and only its root is left with a fractional item.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    when,
    xxhash64,
)

from reelwise.llm.columns import let, make_struct
from reelwise.operators.unions import union_all
from reelwise.sources.folders import ScratchStorage

FAN_IN = 64


def pivotal_round(
    items: DataFrame, scratch: ScratchStorage, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``item`` ids that are rounded up. The result depends on tables in ``scratch``.

    Each row has a unique numeric ``item`` id, a ``group`` with about ``n_items`` rows, a positive
    ``mass``, a probability ``chance`` in [0, 1] and a random 64-bit ``draw``, the only source of
    randomness. Each item is rounded up with probability ``chance``, except for the last unresolved
    item in a group, which is rounded to the nearer of 0 and 1. A group's selected mass therefore
    differs from its expected value by at most half the mass of one item.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    mass = col("mass").cast("double")
    entry = make_struct(
        draw=col("draw"), item=col("item"), mass=mass, held=mass * col("chance")
    )
    leaf_id = pmod("draw", ceil(col("n_items") / fan_in))
    pending = items.select("group", leaf_id.alias("node"), entry.alias("open"))
    selected_dfs = []
    for level in itertools.count():
        nodes = pending.groupBy("group", "node").agg(
            sort_array(collect_list("open")).alias("all")
        )
        nodes = nodes.select(
            "group", "node", _round_sequentially(col("all"), level).alias("outcome")
        )
        nodes, n_non_root = scratch.store_counted(nodes, col("node") > 0)
        selected_dfs.append(nodes.select(explode("outcome.full").alias("item")))
        pending = nodes.selectExpr(
            "group", f"node DIV {fan_in} AS node", "outcome.open"
        )
        if not n_non_root:
            selected_at_root = pending.where(
                2 * col("open.held") >= col("open.mass")
            ).select("open.item")
            return union_all([*selected_dfs, selected_at_root])


def _round_sequentially(entries: Column, level: int) -> Column:
    """Return a struct of a node's rounded-up items (``full``) and unresolved entry (``open``)."""

    def pivot_step(acc: Column, incoming: Column) -> Column:
        current = acc["open"]
        current_gain = least(current["mass"] - current["held"], incoming["held"])
        current_loss = least(incoming["mass"] - incoming["held"], current["held"])
        uniform = shiftrightunsigned(xxhash64(incoming["draw"], lit(level)), 11) / 2**53
        current_is_receiver = uniform * (current_gain + current_loss) < current_loss
        pair = when(current_is_receiver, array(current, incoming))
        pair = pair.otherwise(array(incoming, current))
        return let(pair, lambda p: _transfer_mass(p[0], p[1], acc["full"]))

    initial_state = make_struct(open=entries[0], full=array().cast("array<bigint>"))
    return aggregate(F.slice(entries, 2, size(entries)), initial_state, pivot_step)


def _transfer_mass(receiver: Column, donor: Column, selected_ids: Column) -> Column:
    total = receiver["held"] + donor["held"]
    receiver_rounded_up = make_struct(
        open=donor.withField("held", total - receiver["mass"]),
        full=concat(selected_ids, array(receiver["item"])),
    )
    donor_rounded_down = make_struct(
        open=receiver.withField("held", total), full=selected_ids
    )
    return when(total >= receiver["mass"], receiver_rounded_up).otherwise(
        donor_rounded_down
    )
