"""Per-block task functions for `centrality.pagerank`.

Graph blocks store and exchange whole arrays. Each `SCHEMA` row holds the slice of one array (`part`) for one other
block (`peer`). The order of the vertices shared by two blocks is fixed up front, so later messages omit vertex IDs.
"""

import numpy as np
import pyarrow as pa

SCHEMA = "block int, peer int, part int, data binary"

# Per parent in a block's edges: its fan-out (FANS) and CHILDREN. ASKED lists these parents in the block that owns them.
CHILDREN, FANS, ASKED, DEGREES, ASKED_FANS, VERTICES, PLACES = range(7)
# Messages per iteration: a parent's rank contribution to its children, and their summed contributions to the parent.
SHARES, SUMS = range(7, 9)


def routes(edges: pa.Table) -> pa.Table:
    """Sort a block's edges by parent and emit routing messages to each parent's block."""
    block_ids, peers, parents, children = (
        edges[column].to_numpy() for column in ("block", "peer", "src", "dst")
    )
    order = np.lexsort([children, parents, peers])
    peers, parents = peers[order], parents[order]
    run_starts = _find_run_starts(parents)
    fanouts = np.diff(run_starts, append=len(parents)).astype(np.int32)
    return pa.concat_tables(
        [
            _rows(block_ids[0], peers, CHILDREN, children[order]),
            _rows(block_ids[0], peers[run_starts], FANS, fanouts),
            _encode_messages(
                block_ids[0], peers[run_starts], ASKED, parents[run_starts]
            ),
            _encode_messages(block_ids[0], peers[run_starts], ASKED_FANS, fanouts),
        ]
    )


def layout(routed: pa.Table, vertices: pa.Table) -> pa.Table:
    """Map a block's vertex IDs to local indices and compute vertex degrees."""
    block_id = (routed if len(routed) else vertices)["block"][0].as_py()
    (_, children), (requesters, requested) = _decode_messages(
        routed, CHILDREN, np.int64
    ), _decode_messages(routed, ASKED, np.int64)
    output_ids = vertices["vertex"].to_numpy()
    vertex_ids, indices = np.unique(
        np.concatenate([children, requested, output_ids]), return_inverse=True
    )
    children, requested, indices = np.split(
        indices.astype(np.int32), [len(children), len(children) + len(requested)]
    )
    degrees = np.bincount(children, minlength=len(vertex_ids))
    degrees = degrees + np.bincount(
        requested, _decode_messages(routed, ASKED_FANS, np.int32)[1], len(vertex_ids)
    )
    local_arrays = {
        CHILDREN: children,
        DEGREES: degrees.astype(np.int64),
        VERTICES: output_ids,
        PLACES: indices,
    }
    owners, fanouts = _decode_messages(routed, FANS, np.int32)
    local_tables = (
        _rows(block_id, np.full(len(values), block_id), part, values)
        for part, values in local_arrays.items()
    )
    return pa.concat_tables(
        [
            *local_tables,
            _rows(block_id, owners, FANS, fanouts),
            _rows(block_id, requesters, ASKED, requested),
        ]
    )


def shares(reset: float, block: pa.Table, received: pa.Table) -> pa.Table:
    """Compute the rank contributions that a block sends in the next iteration."""
    score, degrees = _compute_scores(reset, block, received)
    contributions = score / degrees.clip(min=1)
    block_id = block["block"][0].as_py()
    (requesters, requested), (owners, fanouts) = _decode_messages(
        block, ASKED, np.int32
    ), _decode_messages(block, FANS, np.int32)
    sums = np.add.reduceat(
        contributions[_decode_messages(block, CHILDREN, np.int32)[1]],
        fanouts.cumsum() - fanouts,
    )
    return pa.concat_tables(
        [
            _encode_messages(block_id, requesters, SHARES, contributions[requested]),
            _encode_messages(block_id, owners, SUMS, sums),
        ]
    )


def scores(reset: float, block: pa.Table, received: pa.Table) -> pa.Table:
    """Return each `vertex` and its `score` after the final iteration."""
    score = _compute_scores(reset, block, received)[0][
        _decode_messages(block, PLACES, np.int32)[1]
    ]
    return pa.table(
        {"vertex": _decode_messages(block, VERTICES, np.int64)[1], "score": score}
    )


def _compute_scores(
    reset: float, block: pa.Table, received: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return vertex scores and degrees. For a block with edges, `received` is empty only before the first iteration."""
    degrees = _decode_messages(block, DEGREES, np.int64)[1]
    if not len(received):
        return np.where(degrees > 0, 1.0, reset), degrees
    children, fanouts, requested = (
        _decode_messages(block, part, np.int32)[1] for part in (CHILDREN, FANS, ASKED)
    )
    from_parents = np.bincount(
        children,
        _decode_messages(received, SHARES, np.float64)[1].repeat(fanouts),
        len(degrees),
    )
    from_children = np.bincount(
        requested, _decode_messages(received, SUMS, np.float64)[1], len(degrees)
    )
    return reset + (1 - reset) * (from_parents + from_children), degrees


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _rows(block: int, peers: np.ndarray, part: int, values: np.ndarray) -> pa.Table:
    """Serialize `values` into one row per peer. `peers` must be sorted and have one entry per value."""
    run_starts = _find_run_starts(peers)
    offsets = np.append(run_starts, len(values)) * values.itemsize
    data = pa.Array.from_buffers(
        pa.large_binary(),
        len(run_starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
    header = {"block": block, "peer": peers[run_starts], "part": part}
    columns = {
        name: np.full(len(run_starts), value, np.int32)
        for name, value in header.items()
    }
    return pa.table(columns | {"data": data.cast(pa.binary())})


def _encode_messages(
    block: int, peers: np.ndarray, part: int, values: np.ndarray
) -> pa.Table:
    messages = _rows(block, peers, part, values)
    return messages.select(["peer", "block", "part", "data"]).rename_columns(
        messages.column_names
    )


def _decode_messages(
    messages: pa.Table, part: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize one `part` into parallel arrays of peers and values, sorted by peer."""
    row_indices = np.flatnonzero(messages["part"].to_numpy() == part)
    if not len(row_indices):
        return np.empty(0, np.int32), np.empty(0, dtype)
    messages = messages.take(
        row_indices[messages["peer"].to_numpy()[row_indices].argsort()]
    )
    _, offsets, data = messages["data"].combine_chunks().buffers()
    bounds = (
        np.frombuffer(offsets, np.int32, len(messages) + 1) // np.dtype(dtype).itemsize
    )
    return messages["peer"].to_numpy().repeat(np.diff(bounds)), np.frombuffer(
        data, dtype, bounds[-1]
    )
