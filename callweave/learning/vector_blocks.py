"""Compute one hop of embedding propagation for one block of vertices.

A block's ``adjacency`` table has one row per vertex ``id`` and neighbour ``other``. ``pull`` is the neighbour's
weight, ``own_pull`` is the vertex's self-weight, and ``push`` is the vertex's weight in a neighbouring hub's sum.
``pull`` is null in a hub's rows. A message holds either a serialized ``vector`` or a partial sum (``total``) for a hub.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_next_messages(
    adjacency: pa.Table, messages: pa.Table, dimensions: int
) -> pa.Table:
    """Return ``(block, id, vector, total)``: updated vectors per destination block and a partial sum per hub."""
    vertices, vectors = _aggregate_unit_vectors(adjacency, messages, dimensions)
    neighbour_routes = (
        adjacency.filter(adjacency["push"].is_null())
        .select(["block_other", "id"])
        .rename_columns(["block", "id"])
    )
    routes = _distinct(
        pa.concat_tables(
            [
                vertices.select(["block", "id"]).cast(neighbour_routes.schema),
                neighbour_routes,
            ]
        ),
        "block",
        "id",
    )
    packed = pa.array(vectors.view(f"V{4 * dimensions}").ravel().tolist(), pa.binary())
    vector_messages = routes.append_column(
        "vector", packed.take(_find_row_indices(routes["id"], vertices))
    )
    # Spark converts empty lists to Arrow much faster than runs of null lists.
    vector_messages = vector_messages.append_column(
        "total", _to_list_array(np.empty((len(vector_messages), 0)))
    )

    push_arcs = adjacency.filter(adjacency["push"].is_valid())
    hubs = _distinct(push_arcs, "block_other", "other").rename_columns(["block", "id"])
    terms = (
        push_arcs["push"].to_numpy()[:, None]
        * vectors[_find_row_indices(push_arcs["id"], vertices)]
    )
    hub_totals = hubs.append_column(
        "total", _to_list_array(_sum_by_vertex(terms, push_arcs["other"], hubs))
    )
    return pa.concat_tables([vector_messages, hub_totals], promote_options="default")


def compute_final_embeddings(
    adjacency: pa.Table, messages: pa.Table, dimensions: int
) -> pa.Table:
    """Return ``(id, embedding)`` with the updated vector of each vertex in the block."""
    vertices, vectors = _aggregate_unit_vectors(adjacency, messages, dimensions)
    return pa.table({"id": vertices["id"], "embedding": _to_list_array(vectors)})


def _aggregate_unit_vectors(
    adjacency: pa.Table, messages: pa.Table, dimensions: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the vertices and their new unit vectors. The first hop reads the signature columns (one byte per sign)."""
    vertices = _distinct(adjacency, "block", "id", "own_pull")
    pull_arcs = adjacency.filter(adjacency["pull"].is_valid())
    hub_totals = messages.filter(pc.greater(pc.list_value_length(messages["total"]), 0))
    if "signature_id" in adjacency.column_names:
        self_vectors = _unpack_matrix(
            adjacency["signature_id"].take(
                _find_row_indices(vertices["id"], adjacency)
            ),
            np.int8,
            dimensions,
        )
        neighbour_vectors = _unpack_matrix(
            pull_arcs["signature_other"], np.int8, dimensions
        )
    else:
        vector_messages = messages.filter(messages["vector"].is_valid())
        vectors = _unpack_matrix(vector_messages["vector"], np.float32, dimensions)
        self_vectors = vectors[_find_row_indices(vertices["id"], vector_messages)]
        neighbour_vectors = vectors[
            _find_row_indices(pull_arcs["other"], vector_messages)
        ]
    sums = _sum_by_vertex(
        pull_arcs["pull"].to_numpy()[:, None] * neighbour_vectors,
        pull_arcs["id"],
        vertices,
    )
    sums += _sum_by_vertex(
        pc.list_flatten(hub_totals["total"]).to_numpy().reshape(-1, dimensions),
        hub_totals["id"],
        vertices,
    )
    sums += vertices["own_pull"].to_numpy()[:, None] * self_vectors
    return vertices, (
        sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def _distinct(table: pa.Table, *columns: str) -> pa.Table:
    return table.group_by(list(columns), use_threads=False).aggregate([])


def _find_row_indices(ids: pa.ChunkedArray, table: pa.Table) -> np.ndarray:
    """Return the index of the first matching row in ``table`` for each id."""
    return pc.index_in(ids, table["id"].combine_chunks()).to_numpy()


def _sum_by_vertex(
    terms: np.ndarray, vertex_ids: pa.ChunkedArray, vertices: pa.Table
) -> np.ndarray:
    """Sum the rows of ``terms`` grouped by ``vertex_ids``, in the order of ``vertices``."""
    row_indices = _find_row_indices(vertex_ids, vertices)
    return np.stack(
        [np.bincount(row_indices, component, len(vertices)) for component in terms.T],
        axis=1,
        dtype=np.float64,
    )


def _unpack_matrix(packed: pa.ChunkedArray, dtype: type, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype).reshape(-1, dimensions)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
