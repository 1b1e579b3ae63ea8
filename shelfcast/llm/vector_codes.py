"""Compress vectors to one byte per part, with codebooks fitted over cover trees.

Each vector is cut into equal parts, and each part position has a codebook of up to 256 entries.
Blocks of vectors are put into one cover tree per part position, once: a node's children lie within
half its reach and further than that from each other, and every node is a stretch of the points in
tree order, so running sums give the total of any subtree.  To find the nearest entries, a whole
subtree goes to one entry when the triangle inequality proves it for all of its points.  Nodes for
which it doesn't are opened, and only points of undecided leaves are compared one by one.

All arithmetic on points is on whole numbers, so the result doesn't depend on how the vectors are
divided.  Vectors that can't be measured are left out (see ``whole_vectors``).  Repeated rows count
once each and get the same code.  With fewer vectors than entries, each vector gives one.  Vectors
without an id give entries last.  An empty table gives no rows.  Columns other than ``vec_id``,
``embedding`` and ``label`` are ignored.
"""

from __future__ import annotations

import hashlib
import io
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import read_table
from shelfcast.llm.vectors import as_matrix, squared, whole_vectors
from shelfcast.operators.lookups import broadcast_if_within
from shelfcast.session import write_table

DIMENSIONS = 64
PARTS = 16
ENTRIES = 64
ROUNDS = 2
VECTORS_PER_TREE = 16_384
LEAF = 8
POINTS_AT_ONCE = 8192


@dataclass
class CoverTree:
    """Nodes level by level, each a stretch of ``points``, which lie in tree order.

    ``order`` has the place of each of these points in the block, ``reach`` a node's greatest distance
    from its centre to one of its points, ``parent`` the node above and ``levels`` where levels begin.
    """

    points: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    reach: np.ndarray
    parent: np.ndarray
    leaf: np.ndarray
    levels: np.ndarray


def _children(points: np.ndarray, group: np.ndarray, centres: np.ndarray, within: np.ndarray
              ) -> tuple[np.ndarray, list[np.ndarray]]:
    """Share the points of each group out to children, all groups at once.

    ``points`` are sorted by ``group``.  Child 0 keeps the group's centre; each further one is centred on
    the first point that no earlier one of its group has ``within`` reach (squared).  Returns the child of
    each point within its group and, for each turn, the centres by group.
    """
    child = np.zeros(len(points), np.int64)
    left, turn, found = np.arange(len(points)), 0, []
    current = centres
    while len(left):
        found.append(current)
        owner = group[left]
        near = squared(points[left] - current[owner]) <= within[owner]
        child[left[near]] = turn
        left = left[~near]
        owner = group[left]
        firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(left) else left
        current = current.copy()
        current[owner[firsts]] = points[left[firsts]]
        turn += 1
    return child, found


def build_cover_tree(points: np.ndarray) -> CoverTree:
    """A cover tree over one or more points, rows of whole numbers."""
    points, order = points.astype(np.int64), np.arange(len(points))
    begin, end, centre, parent = (np.array(x) for x in ([0], [len(points)], points[:1], [-1]))
    found, levels, above = [], [0], 0
    while len(begin):
        size = end - begin
        group = np.repeat(np.arange(len(begin)), size)
        place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size) + begin[group]
        reach = np.maximum.reduceat(squared(points[place] - centre[group]), np.cumsum(size) - size)
        leaf = (size <= LEAF) | (reach == 0)
        found.append((begin, end, centre, reach, parent, leaf))
        levels.append(levels[-1] + len(begin))
        inner = np.flatnonzero(~leaf)
        inside = ~leaf[group]
        group, place = np.searchsorted(inner, group[inside]), place[inside]
        child, centres = _children(points[place], group, centre[inner], reach[inner] // 4)
        sorted_ = np.lexsort((child, group))
        points[place], order[place] = points[place[sorted_]], order[place[sorted_]]
        group, child = group[sorted_], child[sorted_]
        first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (child[1:] != child[:-1]))[:len(group)])
        begin, last = place[first], np.append(first[1:], len(group)) - 1
        end = place[last] + 1 if len(first) else begin
        centre = np.array(centres)[child[first], group[first]] if len(first) else centre[:0]
        parent = above + inner[group[first]]
        above = levels[-1]
    nodes = [np.concatenate(column) for column in zip(*found, strict=True)]
    return CoverTree(points, order, *nodes, np.array(levels))


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.concatenate([
        squared(points[i:i + POINTS_AT_ONCE, None] - entries[None]).argmin(axis=1)
        for i in range(0, len(points), POINTS_AT_ONCE)] or [np.zeros(0, np.int64)])


def nearest_entries(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, entry): stretches of the tree's points with the number of their nearest entry.

    Equal distances go to the smaller number.  The stretches cover all points, in no order.
    """
    opened = np.zeros(len(tree.begin), bool)
    whole, single = [], [np.zeros(0, np.int64)]
    for low, high in zip(tree.levels[:-1].tolist(), tree.levels[1:].tolist(), strict=True):
        nodes = np.arange(low, high)
        if low:
            nodes = nodes[opened[tree.parent[low:high]]]
        for i in range(0, len(nodes), POINTS_AT_ONCE):
            some = nodes[i:i + POINTS_AT_ONCE]
            distance = np.sqrt(squared(tree.centre[some, None] - entries[None]))
            entry, rows = distance.argmin(axis=1), np.arange(len(some))
            least = distance[rows, entry]
            distance[rows, entry] = np.inf
            # A hair less than the next distance, for square roots are rounded.
            sure = least + 2 * np.sqrt(tree.reach[some]) < distance.min(axis=1) * (1 - 1e-12)
            whole.append((tree.begin[some[sure]], tree.end[some[sure]], entry[sure]))
            open_ = some[~sure]
            opened[open_] = True
            leaves = open_[tree.leaf[open_]]
            size = tree.end[leaves] - tree.begin[leaves]
            single.append(np.arange(size.sum()) + np.repeat(tree.begin[leaves] - np.cumsum(size) + size, size))
    alone = np.concatenate(single)
    whole.append((alone, alone + 1, _nearest(tree.points[alone], entries)))
    begin, end, entry = (np.concatenate(x) for x in zip(*whole, strict=True))
    return begin, end, entry


def _stored(trees: list[CoverTree]) -> bytes:
    """The trees as bytes, with numbers of 32 bits where they fit."""
    out, arrays = io.BytesIO(), {}
    for i, tree in enumerate(trees):
        for f in fields(tree):
            array = getattr(tree, f.name)
            fits = array.dtype == np.int64 and array.max() < 1 << 31
            arrays[f"{i}_{f.name}"] = array.astype("i4") if fits else array
    np.savez(out, **arrays)
    return out.getvalue()


def _read(data: bytes) -> list[CoverTree]:
    with np.load(io.BytesIO(data), allow_pickle=False) as arrays:
        count = len(arrays.files) // len(fields(CoverTree))
        return [CoverTree(*(_wide(arrays[f"{i}_{f.name}"]) for f in fields(CoverTree))) for i in range(count)]


def _wide(array: np.ndarray) -> np.ndarray:
    return array.astype("i8") if array.dtype == np.int32 else array


def tree_blocks(vectors: DataFrame, parts: int, dimensions: int) -> DataFrame:
    """(rows, trees): blocks of vectors within a partition, with one cover tree per part position.

    ``rows`` are the other columns of the block's vectors.
    """
    width = dimensions // parts

    def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        matrix = as_matrix(whole.column(whole.num_columns - 1), dimensions)
        trees = [build_cover_tree(matrix[:, i:i + width]) for i in range(0, dimensions, width)]
        others = pa.StructArray.from_arrays(whole.columns[:-1], whole.schema.names[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(others)], pa.int32()), others),
             pa.array([_stored(trees)], pa.binary())], ["rows", "trees"])

    def build(batches):
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, VECTORS_PER_TREE - size)
                held, size, batch = [*held, part], size + part.num_rows, batch.slice(part.num_rows)
                if size == VECTORS_PER_TREE:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    others = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in vectors.schema.fields[:-1])
    return vectors.mapInArrow(build, f"rows array<struct<{others}>>, trees binary")


def fitted_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the mean, rounded down, of the parts nearest to it; unused ones stay.

    ``codebooks`` has one row per part position, entry and component.  Subtrees that go to one entry whole
    add their totals at once.  One number per component of the codebooks reaches the Spark driver.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches):
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for data in batch.column(0):
                for part, tree in enumerate(_read(data.as_py())):
                    begin, end, entry = nearest_entries(tree, codebooks[part])
                    running = np.zeros((len(tree.points) + 1, width), np.int64)
                    np.cumsum(tree.points, axis=0, out=running[1:])
                    np.add.at(totals[part], entry, np.column_stack([running[end] - running[begin], end - begin]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

    added = (blocks.select("trees").mapInArrow(add_up, "place bigint, total bigint")
             .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    totals = np.zeros((parts, entries, width + 1), object)
    for row in added.collect():
        totals.flat[row.place] = int(row.total)
    used = totals[..., -1] > 0
    fitted = codebooks.copy()
    fitted[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return fitted


def coded_vectors(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The other columns of the vectors, ``code`` with two hexadecimal digits per part, and ``error``: how far
    the parts are from their entries, squared and added up."""
    parts = len(codebooks)

    def encode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                rows = batch.column(0)[row].values
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part, tree in enumerate(_read(batch.column(1)[row].as_py())):
                    begin, end, entry = nearest_entries(tree, codebooks[part])
                    found = np.argsort(begin)
                    entry = np.repeat(entry[found], (end - begin)[found])
                    codes[tree.order, part] = entry
                    error[tree.order] += squared(tree.points - codebooks[part][entry])
                digits = codes.tobytes().hex().encode()
                offsets = np.arange(len(rows) + 1, dtype="i4") * (2 * parts)
                code = pa.StringArray.from_buffers(len(rows), pa.py_buffer(offsets), pa.py_buffer(digits))
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), code, pa.array(error)], [*(f.name for f in rows.type), "code", "error"])

    others = blocks.schema["rows"].dataType.elementType
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.fields)
    return blocks.select("rows", "trees").mapInArrow(encode, f"{names}, code string, error bigint")


def compress_vectors(table: DataFrame, keep: tuple[str, ...] = ("vec_id",), parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, dimensions: int = DIMENSIONS
                     ) -> tuple[DataFrame, np.ndarray]:
    """The codes and errors of all vectors that can be measured, and the codebooks.

    Codebooks start as the parts of the vectors with the smallest ``vec_id``.
    """
    vectors = write_table(whole_vectors(table, dimensions, keep), "whole-vectors")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, dimensions // parts)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    if not len(first):
        return vectors.select(*keep, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), codebooks
    blocks = write_table(tree_blocks(vectors, parts, dimensions), "cover-trees")
    for _ in range(rounds):
        codebooks = fitted_codebooks(blocks, codebooks)
    return coded_vectors(blocks, codebooks), codebooks


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"), ("vec_id", "label"))
    coded = write_table(coded, "vector-codes")
    by_label = broadcast_if_within(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, coded["label"].eqNullSafe(by_label["_label"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
