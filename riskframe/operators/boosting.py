"""Gradient-boosted trees for two classes, grown from sums that Spark adds up over the rows.

Every feature is cut into at most ``BINS`` bins once.  A level of a tree then
needs one pass over the binned rows, which returns the number of rows and the
sum of their residuals per node, feature and bin: a table whose size doesn't
depend on the number of rows.  Rows stay on the executors as blocks of NumPy
arrays.  Sums are exact, so the trees don't depend on the order of the rows
unless rows are sampled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The functions below travel with the job, so executors needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = "features"
BINS = 32
#: Rows of a block; few enough for a count and a sum to share one exact number.
BLOCK_ROWS = 1 << 16
#: A pass has a task per so many rows at least, as starting a Python task takes as long as counting them.
TASK_ROWS = 1 << 18
#: A residual counts in these units, and a row as ``ROW`` of them.
UNIT = 2.0**-16
ROW = 2.0**36
#: So many bins of several features together are counted at once; their sums stay in the processor's cache.
JOINT_BINS = 2048
#: After so many trees the rows' margins are stored; in between they are worked out from the latest trees.
TREES_PER_STORE = 8

#: Node ``i`` has the children ``2 * i + 1`` (at most the cut) and ``2 * i + 2``; ``feature`` is -1 in a leaf, ``rows`` 0 if there is no such node.
NODE = [("feature", "i4"), ("cut", "i4"), ("value", "f8"), ("rows", "i8"), ("gain", "f8")]


def feature_matrix(vectors: pa.Array) -> np.ndarray:
    """Features by rows from a column of equally long arrays."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).T


def bin_codes(matrix: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    """How many cuts of its feature lie below each value."""
    return np.stack([np.searchsorted(c, values) for c, values in zip(cuts, matrix)]).astype(np.uint8)


def leaves_reached(codes: list, tree: np.ndarray, depth: int):
    """Place of the node in which each row ends, counted from the left at ``depth``; leaves above have the leftmost place below them.

    ``codes`` has an array per feature, or one number if all rows share it.
    """
    features, cuts = tree["feature"].tolist(), tree["cut"].tolist()
    kind = np.min_scalar_type((1 << depth) - 1).type

    def below(i: int, left: int):
        f = features[i]
        if not left or f < 0:
            return kind(0)
        if np.ndim(codes[f]) == 0:
            right = int(codes[f] > cuts[i])
            return below(2 * i + 1 + right, left - 1) | kind(right << (left - 1))
        # Without branches: the left place, with those bits turned that differ where the row goes right.
        place = below(2 * i + 1, left - 1)
        turned = place ^ (below(2 * i + 2, left - 1) | kind(1 << (left - 1)))
        return place ^ turned * (codes[f] > cuts[i]).view(np.uint8)

    return below(0, depth)


def leaf_values(tree: np.ndarray) -> np.ndarray:
    """The value of each place that :func:`leaves_reached` can return for a whole tree."""
    depth = len(tree).bit_length() - 1
    values = np.zeros(1 << depth)
    for i in np.flatnonzero((tree["feature"] < 0) & (tree["rows"] > 0)).tolist():
        level = (i + 1).bit_length() - 1
        values[(i + 1 - (1 << level)) << (depth - level)] = tree["value"][i]
    return values


def margins(codes: list, trees: list[np.ndarray], n: int) -> np.ndarray:
    """Sum of the trees' values for each of ``n`` rows; ``codes`` as in :func:`leaves_reached`."""
    total = np.zeros(n)
    for tree in trees:
        total += leaf_values(tree).take(leaves_reached(codes, tree, len(tree).bit_length() - 1))
    return total


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``BLOCK_ROWS``."""
    held, n = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            if n + part.num_rows > BLOCK_ROWS:
                yield pa.concat_batches(held)
                held, n = [], 0
            held.append(part)
            n += part.num_rows
    if n:
        yield pa.concat_batches(held)


def _to_blocks(batches: Iterator[pa.RecordBatch], cuts: list[list[float]]) -> Iterator[pa.RecordBatch]:
    for rows in _joined(batches):
        codes, labels = bin_codes(feature_matrix(rows.column(0)), cuts), rows.column(1).to_numpy(zero_copy_only=False).astype(np.int8)
        yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "labels": [labels.tobytes()]})


def _response_sums(batches: Iterator[pa.RecordBatch], cuts: list[list[float]], trees: list[np.ndarray], settings: list[dict[int, float]]):
    """Rows and the sum of their probabilities under each setting."""
    alike: dict[tuple, list[int]] = {}
    for s, given in enumerate(settings):
        alike.setdefault(tuple(sorted(given)), []).append(s)
    for rows in _joined(batches):
        n, sums = rows.num_rows, np.zeros(len(settings))
        codes = list(bin_codes(feature_matrix(rows.column(0)), cuts))
        for features, members in alike.items():
            asked = [bool(np.isin(tree["feature"], features).any()) for tree in trees]
            same = margins(codes, [t for t, a in zip(trees, asked) if not a], n)
            others = [t for t, a in zip(trees, asked) if a]
            for s in members:
                given = {f: np.searchsorted(cuts[f], value) for f, value in settings[s].items()}
                margin = same + margins([given.get(f, c) for f, c in enumerate(codes)], others, n)
                sums[s] = (1 / (1 + np.exp(-2 * margin))).sum()
        yield pa.RecordBatch.from_pydict({"setting": pa.array(range(len(settings)), pa.int32()), "total": sums, "n": pa.array([n] * len(settings), pa.int64())})


def _open_block(row, n_models: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin codes by feature, labels as -1 and 1, and each model's margins of a block's rows."""
    labels = np.frombuffer(row["labels"], np.int8) * np.int8(2) - np.int8(1)
    return np.frombuffer(row["codes"], np.uint8).reshape(-1, len(labels)), labels, np.zeros((n_models, len(labels)))


def _advance(block, trees: list[list[np.ndarray]]):
    codes, labels, before = block
    return codes, labels, np.stack([m + margins(codes, latest, len(labels)) for m, latest in zip(before, trees)])


def _packs(bins: list[int]) -> list[list[int]]:
    """Features in packs whose joint bins are few enough to be counted at once."""
    packs = []
    for f in sorted(range(len(bins)), key=lambda f: -bins[f]):
        pack = next((p for p in packs if np.prod([bins[g] for g in p]) * bins[f] <= JOINT_BINS), None)
        if pack is None:
            packs.append(pack := [])
        pack.append(f)
    return packs


def _row_weights(part: int, i: int, block, models: list[tuple], first: bool) -> dict[int, np.ndarray]:
    """For each growing model, what each row of a block adds to the sums: itself and its residual in one number, 0 if the tree doesn't see it."""
    codes, labels, before = block
    weights = {}
    for m, latest, _, sampling, seed in models:
        residual = labels if first else 4 * labels / (1 + np.exp(2 * labels * (before[m] + margins(codes, latest, len(labels)))))
        weights[m] = np.rint(residual / UNIT) + ROW
        if sampling < 1:
            weights[m] *= np.random.default_rng([*seed, part, i]).random(len(labels), np.float32) < sampling
    return weights


def _weigh(part: int, blocks: Iterator, models: list[tuple], first: bool):
    """Blocks with their rows' weights, which stay the same for all levels of a tree."""
    for i, block in enumerate(blocks):
        yield block[0], _row_weights(part, i, block, models, first)


def _level_sums(part: int, blocks: Iterator, models: list[tuple], level: int, first: bool, bins: list[int]):
    """Rows and residuals by node of a level, feature and bin, over one partition, for each growing model.

    A model is its place, latest trees, growing tree, row sampling and seed.
    Nodes that don't exist get the sums of rows that ended in a leaf above.
    Blocks may come from :func:`_weigh`; else their rows are weighed here.
    """
    width, packs = 1 << level, _packs(bins)
    sizes = [[bins[f] for f in pack] for pack in packs]
    # By model and pack: rows and residuals by node and joint bin.
    joint = [[np.zeros((2, width * int(np.prod(size)))) for size in sizes] for _ in models]
    i = -1
    for i, block in enumerate(blocks):
        codes = block[0]
        weights = block[1] if len(block) == 2 else _row_weights(part, i, block, models, first)
        packed = []
        for pack in packs:
            code = codes[pack[0]].astype(np.uint16)
            for f in pack[1:]:
                code = code * np.uint16(bins[f]) + codes[f]
            packed.append(code)
        for (m, _, tree, _, _), found in zip(models, joint):
            place = np.broadcast_to(leaves_reached(codes, tree, level), codes.shape[1]).astype(np.intp)
            for code, total in zip(packed, found):
                size = total.shape[1]
                both = np.bincount(place * (size // width) + code, weights[m], size)
                rows = np.rint(both / ROW)
                total[0] += rows
                total[1] += both - rows * ROW
    if i < 0:
        return
    sums = np.zeros((len(models), 2, len(bins), width, BINS))
    for found, of_model in zip(joint, sums):
        for pack, size, total in zip(packs, sizes, found):
            total = total.reshape(2, width, *size)
            for k, f in enumerate(pack):
                of_model[:, f, :, : bins[f]] = total.sum(tuple(a + 2 for a in range(len(pack)) if a != k))
    yield sums


def _split_level(tree: np.ndarray, level: int, sums: np.ndarray, n_used: int, rate: float, seed: list[int]) -> bool:
    """Split the nodes of a level where that lowers the variance of the residuals most; whether any was split."""
    n_features = sums.shape[1]
    # By node, feature and bin.
    rows, residuals = sums.transpose(0, 2, 1, 3)
    residuals = residuals * UNIT
    left_n, left = rows.cumsum(-1), residuals.cumsum(-1)
    all_n, whole = left_n[..., -1:], left[..., -1:]
    right_n, right = all_n - left_n, whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left**2 / left_n + right**2 / right_n - whole**2 / all_n) / all_n
    gain[(left_n == 0) | (right_n == 0)] = 0
    split = False
    for k in range(1 << level):
        i = (1 << level) - 1 + k
        if level == 0:
            tree[i] = (-1, 0, rate * whole[k, 0, 0] / max(all_n[k, 0, 0], 1), all_n[k, 0, 0], 0)
        used = np.random.default_rng([*seed, i]).permutation(n_features)[:n_used]
        allowed = np.zeros_like(gain[k])
        allowed[used] = gain[k][used]
        f, c = np.unravel_index(allowed.argmax(), allowed.shape)
        if tree["rows"][i] and allowed[f, c] > 1e-12:
            tree["feature"][i], tree["cut"][i], tree["gain"][i] = f, c, allowed[f, c]
            tree[2 * i + 1] = (-1, 0, rate * left[k, f, c] / left_n[k, f, c], left_n[k, f, c], 0)
            tree[2 * i + 2] = (-1, 0, rate * right[k, f, c] / right_n[k, f, c], right_n[k, f, c], 0)
            split = True
    return split


@dataclass(frozen=True)
class Tree:
    """A fitted tree; its nodes are numbered as in ``NODE``."""

    nodes: np.ndarray

    @property
    def numNodes(self) -> int:
        return int((self.nodes["rows"] > 0).sum())


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``probability`` (a vector of both classes) and ``prediction``."""

    cuts = Param(Params._dummy(), "cuts", "the values that separate the bins of each feature")
    nodes = Param(Params._dummy(), "nodes", "the nodes of every tree")

    @keyword_only
    def __init__(self, *, cuts=None, nodes=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def trees(self) -> list[Tree]:
        return [Tree(np.array([tuple(n) for n in tree], NODE)) for tree in self.getOrDefault(self.nodes)]

    def margin(self, sizes: list[int] | None = None) -> Column:
        """Array of each row's margins after the first ``sizes`` trees, by default after all."""
        cuts, trees = self.getOrDefault(self.cuts), [t.nodes for t in self.trees]
        ends = sizes or [len(trees)]

        @F.arrow_udf("array<double>")
        def staged(vectors: pa.Array) -> pa.Array:
            n = len(vectors)
            codes = bin_codes(feature_matrix(vectors), cuts) if n else []
            found = np.stack([margins(codes, trees[:end], n) for end in ends], axis=1)
            return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(ends), found.ravel())

        return staged(vector_to_array(FEATURES))

    def mean_responses(self, dataset: DataFrame, settings: list[dict[int, float]]) -> DataFrame:
        """Mean probability of class 1 over all rows under each setting: the values that some features, by index, have in every row."""
        work = partial(_response_sums, cuts=self.getOrDefault(self.cuts), trees=[t.nodes for t in self.trees], settings=settings)
        sums = dataset.select(vector_to_array(FEATURES)).mapInArrow(work, "setting int, total double, n bigint")
        return sums.groupBy("setting").agg((F.sum("total") / F.sum("n")).alias("mean_probability"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        p = 1 / (1 + F.exp(-2 * F.col("_margin")[0]))
        out = dataset.withColumn("_margin", self.margin()).withColumn("_margin", p)
        both = array_to_vector(F.array(1 - F.col("_margin"), F.col("_margin")))
        return out.withColumns({"probability": both, "prediction": (F.col("_margin") > 0.5).cast("double")}).drop("_margin")


class BoostedTrees(Estimator):
    """Boosting for log loss: each tree fits the residuals that the trees before it left.

    A tree sees ``row_sampling`` of the rows, a node ``feature_sampling`` of the features.
    """

    def __init__(self, n_trees: int, max_depth: int, learning_rate: float, row_sampling: float, feature_sampling: float, seed: int, label: str):
        super().__init__()
        self.n_trees, self.max_depth, self.learning_rate = n_trees, max_depth, learning_rate
        self.row_sampling, self.feature_sampling, self.seed, self.label = row_sampling, feature_sampling, seed, label

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        return fit_together(dataset, [self])[0]


def fit_together(dataset: DataFrame, estimators: list[BoostedTrees]) -> list[BoostedTreesModel]:
    """A model for each estimator, all grown in the same passes over the rows; the label is the first one's."""
    sc = dataset.sparkSession.sparkContext
    rows = dataset.select(vector_to_array(FEATURES).alias("x"), F.col(estimators[0].label).cast("int").alias("label"))
    n_features = len(rows.first()["x"])
    steps = [k / (BINS - 1) for k in range(BINS - 1)]
    # One task merges the quantiles of all others, so these are no more than there are cores.
    n, *values = rows.coalesce(sc.defaultParallelism).agg(F.count(F.lit(1)), *[g for f in range(n_features) for g in (F.percentile_approx(F.col("x")[f], steps), F.max(F.col("x")[f]))]).first()
    # Nothing lies above the largest value, so it separates nothing.
    cuts = [sorted({v for v in found if v < most}) for found, most in zip(values[::2], values[1::2])]
    level_sums = partial(_level_sums, bins=[len(c) + 1 for c in cuts])
    blocks = rows.coalesce(min(sc.defaultParallelism, -(-n // TASK_ROWS))).mapInArrow(partial(_to_blocks, cuts=cuts), "codes binary, labels binary")
    stored = blocks.rdd.map(partial(_open_block, n_models=len(estimators))).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    outdated, done = [], 0
    trees: list[list[np.ndarray]] = [[] for _ in estimators]
    for t in range(max(e.n_trees for e in estimators)):
        if t - done == TREES_PER_STORE:
            outdated.append(stored)
            stored = stored.map(partial(_advance, trees=[grown[done:] for grown in trees])).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            done = t
        growing = [m for m, e in enumerate(estimators) if t < e.n_trees]
        for m in growing:
            tree = np.zeros((2 << estimators[m].max_depth) - 1, NODE)
            tree["feature"] = -1
            trees[m].append(tree)
        describe = lambda m: (m, trees[m][done:t], trees[m][t], estimators[m].row_sampling, [estimators[m].seed, t])
        weighed = stored.mapPartitionsWithIndex(partial(_weigh, models=[describe(m) for m in growing], first=t == 0)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        level = 0
        while growing := [m for m in growing if level < estimators[m].max_depth]:
            models = [describe(m) for m in growing]
            total = weighed.mapPartitionsWithIndex(partial(level_sums, models=models, level=level, first=t == 0)).reduce(np.add)
            while outdated:
                outdated.pop().unpersist()
            split = []
            for m, sums in zip(growing, total):
                e = estimators[m]
                n_used = int(np.ceil(e.feature_sampling * n_features))
                if _split_level(trees[m][t], level, sums, n_used, e.learning_rate if t else 1.0, [e.seed, t]):
                    split.append(m)
            growing, level = split, level + 1
        outdated.append(weighed)
    while outdated:
        outdated.pop().unpersist()
    stored.unpersist()
    return [BoostedTreesModel(cuts=cuts, nodes=[tree.tolist() for tree in grown]) for grown in trees]
