"""Sparse matrix products over blocks of vertices, for the rounds of PageRank.

A vertex number has the vertex's block in its high bits and its place in the block in the
low ones, as ``monotonically_increasing_id`` gives them out.  The edges that leave a block are
packed once, sorted by target.  A round then is, for each block, a few passes over arrays: it
sums what it was sent, and sends one packed row to each block that it has edges to.

A block's own row has no ``places``.  It carries the ranks so far to the next round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE_BITS = 33
PACKED = "block long, bucket int, sources binary, weights binary, starts binary, targets binary"
SENT = "block long, size long, places binary, amounts binary"


def block_of(vertex: str) -> Column:
    return F.shiftright(vertex, PLACE_BITS)


def place_of(vertex: np.ndarray) -> np.ndarray:
    return (vertex & ((1 << PLACE_BITS) - 1)).astype(np.uint32)


def packed(key: tuple, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> pa.Table:
    """The edges of a block in one row: sources and weights by target, and where each target starts."""
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    arrays = {"sources": place_of(sources[order]), "weights": weights[order],
              "starts": starts.astype(np.uint32), "targets": targets[starts]}
    return pa.table({"block": pa.array([key[0].as_py()], pa.int64()),
                     "bucket": pa.array([key[1].as_py()], pa.int32()),
                     **{name: pa.array([values.tobytes()], pa.binary()) for name, values in arrays.items()}})


def pack_sources(key: tuple, rows: pa.Table) -> pa.Table:
    """Pack rows that list the targets of one source each."""
    edges = pa.concat_arrays([lists.flatten() for lists in rows["targets"].chunks])
    lengths = pc.list_value_length(rows["targets"]).to_numpy()
    return packed(key, np.repeat(rows["vertex"].to_numpy(), lengths), edges.field("dst").to_numpy(),
                  edges.field("n").to_numpy() / np.repeat(rows["out_n"].to_numpy(), lengths))


def pack_edges(key: tuple, rows: pa.Table) -> pa.Table:
    """Pack rows of one edge each."""
    return packed(key, *(rows[name].to_numpy() for name in ("vertex", "dst", "w")))


def pass_on(key: tuple, sent: pa.Table, edges: pa.Table, tol: float, reset: float) -> pa.Table:
    """One round of a block: what its vertices were sent, and what they send in turn."""
    size = pc.max(sent["size"]).as_py()
    delta, ranks = np.zeros(size), np.zeros(size)
    for places, amounts in zip(sent["places"], sent["amounts"]):
        if places.is_valid:
            delta[np.frombuffer(places.as_buffer(), np.uint32)] += np.frombuffer(amounts.as_buffer())
        elif amounts.is_valid:
            ranks = np.frombuffer(amounts.as_buffer())
        else:
            delta += reset
    out = []
    # Copies of a block for its hot sources leave the ranks to the first.
    if len(key) == 1 or key[1].as_py() == 0:
        out.append((key[0].as_py(), size, None, (ranks + delta).tobytes()))
    passing = np.where(delta > tol, delta * (1 - reset), 0)
    if passing.any():
        for row in zip(*(edges[name] for name in ("sources", "weights", "starts", "targets"))):
            sources, weights, starts, targets = (
                np.frombuffer(value.as_buffer(), kind)
                for value, kind in zip(row, (np.uint32, np.float64, np.uint32, np.int64)))
            amounts = np.add.reduceat(passing[sources] * weights, starts)
            some = np.flatnonzero(amounts)
            amounts, targets = amounts[some], targets[some]
            blocks = targets >> PLACE_BITS
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
            for start, stop in zip(cuts, [*cuts[1:], len(blocks)]):
                out.append((int(blocks[start]), None, place_of(targets[start:stop]).tobytes(),
                            amounts[start:stop].tobytes()))
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    columns = zip(*out) if out else [[]] * 4
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, kinds)],
                    ["block", "size", "places", "amounts"])


def unpack_ranks(batches):
    """``vertex, pagerank`` from the blocks' own rows."""
    for batch in batches:
        for block, amounts in zip(batch["block"], batch["amounts"]):
            ranks = np.frombuffer(amounts.as_buffer())
            first = block.as_py() << PLACE_BITS
            yield pa.record_batch([pa.array(np.arange(first, first + len(ranks))), pa.array(ranks)],
                                  ["vertex", "pagerank"])
