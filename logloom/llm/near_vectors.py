"""Near-duplicate vectors found with navigable small-world graphs, one per shard.

Vectors of one label are cut into shards of bounded size. Each shard gets a hierarchical
graph whose links lead from any vector towards its nearest ones. All vectors of the label
are then looked up in every shard's graph by beam search; beams widen until a brute-force
audit of a sample finds no missing link. Found pairs are confirmed by their cosine in
double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.llm.store import written
from logloom.sources.tables import read_table

SHARD = 8192  # vectors of a graph
DEGREE = 16  # links of a node; twice as many on the lowest layer
BUILD_BEAM, SEARCH_BEAM = 48, 32
QUERIES = 256  # searched in step
AUDITED = 64  # queries of each lookup that are also answered by brute force
RECALL = 0.999  # that the audit demands


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    ``layers[l]`` lists each node's neighbours on layer l, -1 where there are fewer. Node 0
    is on every layer.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 11) -> Graph:
        n = len(vectors)
        level = (np.random.default_rng(seed).exponential(1 / np.log(DEGREE), n)).astype(int)
        top = max(0, int(np.log(max(n, 2)) / np.log(DEGREE)) - 1)
        level = np.minimum(level, top)
        level[0] = top
        graph = cls(vectors, [np.full((n, DEGREE * (1 if k else 2)), -1, np.int32) for k in range(top + 1)])
        done = 1
        while done < n:
            new = np.arange(done, min(n, done + min(done, QUERIES)))
            entry = np.zeros((len(new), 1), np.int64)
            for k in range(top, -1, -1):
                found, likeness = graph._beam(vectors[new], entry, BUILD_BEAM if k <= level[new].max() else 8, k)
                entry = found[:, :8]
                own = new[level[new] >= k]
                if len(own):
                    rows = level[new] >= k
                    among = vectors[own] @ vectors[own].T
                    np.fill_diagonal(among, -np.inf)
                    near = np.argsort(-among, axis=1)[:, :DEGREE]
                    graph._connect(k, own, np.hstack([found[rows], own[near]]),
                                   np.hstack([likeness[rows], np.take_along_axis(among, near, 1)]))
            done += len(new)
        graph._reach_all()
        return graph

    def _reach_all(self) -> None:
        """Add links on the lowest layer until every node can be reached from node 0."""
        while True:
            reached, edge = np.zeros(len(self.vectors), bool), np.zeros(1, np.int64)
            while len(edge):
                reached[edge] = True
                edge = np.unique(self.layers[0][edge])
                edge = edge[edge >= 0]
                edge = edge[~reached[edge]]
            lost = np.flatnonzero(~reached)[:QUERIES]
            if not len(lost):
                return
            found = self._beam(self.vectors[lost], np.zeros((len(lost), 1), np.int64), 8, 0)[0][:, 0]
            near, first = np.unique(found, return_index=True)
            more = np.full((len(self.vectors), 1), -1, np.int32)
            more[near, 0] = lost[first]
            self.layers[0] = np.hstack([self.layers[0], more])

    def _beam(self, queries: np.ndarray, entry: np.ndarray, width: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` most similar nodes that a beam search from ``entry`` finds for each
        query, best first, and their cosines; missing ones are -1."""
        links, n = self.layers[layer], len(self.vectors)
        ids = np.full((len(queries), width), -1, np.int64)
        likeness = np.full((len(queries), width), -np.inf, np.float32)
        tried = np.zeros((len(queries), width), bool)
        seen = np.zeros((len(queries), n + 1), bool)
        seen[:, n] = True  # stands for -1
        fresh = np.where(entry < 0, n, entry)
        rows = np.arange(len(queries))
        while True:
            fresh.sort(axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = n
            fresh[seen[rows[:, None], fresh]] = n
            seen[rows[:, None], fresh] = True
            some = np.matmul(self.vectors[np.minimum(fresh, n - 1)], queries[rows][:, :, None])[:, :, 0]
            some[fresh == n] = -np.inf
            all_ids = np.hstack([ids[rows], fresh])
            all_likeness = np.hstack([likeness[rows], some])
            all_tried = np.hstack([tried[rows], fresh == n])
            order = np.argsort(-all_likeness, axis=1, kind="stable")[:, :width]
            ids[rows] = np.take_along_axis(all_ids, order, 1)
            likeness[rows] = np.take_along_axis(all_likeness, order, 1)
            tried[rows] = np.take_along_axis(all_tried, order, 1) | np.isneginf(likeness[rows])
            rows = rows[~tried[rows].all(axis=1)]
            if not len(rows):
                break
            step = np.argsort(tried[rows], axis=1, kind="stable")[:, :max(4, width // 16)]  # best untried nodes
            picked = np.where(np.take_along_axis(tried[rows], step, 1), -1, np.take_along_axis(ids[rows], step, 1))
            tried[rows[:, None], step] = True
            fresh = np.where(picked[:, :, None] < 0, -1, links[picked]).reshape(len(rows), -1).astype(np.int64)
            fresh[fresh < 0] = n
        ids[np.isneginf(likeness)] = -1
        return ids, likeness

    def _chosen(self, found: np.ndarray, likeness: np.ndarray, degree: int) -> np.ndarray:
        """Of each row's candidates, ``degree`` neighbours: first those nearer to the row's node
        than to any neighbour chosen before, then the most similar others."""
        order = np.argsort(-likeness, axis=1, kind="stable")[:, :4 * DEGREE]
        found, likeness = np.take_along_axis(found, order, 1), np.take_along_axis(likeness, order, 1)
        there = self.vectors[np.maximum(found, 0)]
        between = np.matmul(there, there.transpose(0, 2, 1))
        chosen = np.zeros(found.shape, bool)
        closest = np.full(found.shape, -np.inf, np.float32)  # of a candidate to those chosen
        for c in range(found.shape[1]):
            chosen[:, c] = (likeness[:, c] > closest[:, c]) & np.isfinite(likeness[:, c])
            closest = np.where(chosen[:, c, None], np.maximum(closest, between[:, c]), closest)
        first = np.argsort(np.where(np.isfinite(likeness), ~chosen, 2), axis=1, kind="stable")[:, :degree]
        out = np.full((len(found), degree), -1, np.int32)
        out[:, :first.shape[1]] = np.where(np.isfinite(np.take_along_axis(likeness, first, 1)),
                                           np.take_along_axis(found, first, 1), -1)
        return out

    def _connect(self, layer: int, new: np.ndarray, found: np.ndarray, likeness: np.ndarray) -> None:
        """Link new nodes with their best candidates, and those back with them."""
        links = self.layers[layer]
        links[new] = self._chosen(found, likeness, links.shape[1])
        a, b = np.repeat(new, links.shape[1]), links[new].ravel().astype(np.int64)
        a, b = a[b >= 0], b[b >= 0]
        near = np.einsum("nd,nd->n", self.vectors[a], self.vectors[b])
        order = np.lexsort((-near, b))
        a, b, near = a[order], b[order], near[order]
        node, start = np.unique(b, return_index=True)
        place = np.arange(len(b)) - start[np.searchsorted(node, b)]
        few = place < 2 * DEGREE
        back = np.full((len(node), 2 * DEGREE), -1, np.int64)
        back[np.searchsorted(node, b[few]), place[few]] = a[few]
        found = np.hstack([links[node], back])
        twice = np.sort(found, axis=1)
        found = np.where(np.hstack([np.zeros((len(node), 1), bool), twice[:, 1:] == twice[:, :-1]]), -1, twice)
        near = np.matmul(self.vectors[np.maximum(found, 0)], self.vectors[node][:, :, None])[:, :, 0]
        near[found < 0] = -np.inf
        links[node] = self._chosen(found, near, links.shape[1])

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) pairs of cosine ``least`` or more. A beam that is full of such nodes is
        widened until it holds a less similar one."""
        entry = np.zeros((len(queries), 1), np.int64)
        for k in range(len(self.layers) - 1, 0, -1):
            entry = self._beam(queries, entry, 8, k)[0]
        rows, pairs = np.arange(len(queries)), []
        while len(rows):
            ids, likeness = self._beam(queries[rows], entry[rows], min(width, len(self.vectors)), 0)
            full = (likeness[:, -1] >= least) & (width < len(self.vectors))
            q, at = np.nonzero((likeness >= least) & ~full[:, None])
            pairs.append((rows[q], ids[q, at]))
            rows, width = rows[full], 4 * width
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def look_up(graph: Graph, exact: np.ndarray, queries: np.ndarray, least: float):
    """Blocks of (query, node) links of cosine ``least`` or more, each given in full.

    ``exact`` and ``queries`` are unit vectors in double precision. A sample of the queries is
    answered by brute force first, and beams widen until the graph finds those links too.
    """
    near = least - 1e-5  # single precision may err this far
    sample = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
    there = int((sample @ exact.T >= least).sum())
    width = SEARCH_BEAM

    def confirmed(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        q, node = graph.within(part.astype(np.float32), near, width)
        true = np.concatenate([np.einsum("nd,nd->n", part[q[i:i + 65536]], exact[node[i:i + 65536]]) >= least
                               for i in range(0, len(q), 65536)] or [np.zeros(0, bool)])
        return q[true], node[true]
    while len(confirmed(sample)[0]) < RECALL * there and width < len(exact):
        width *= 2
    for at in range(0, len(queries), QUERIES):
        q, node = confirmed(queries[at:at + QUERIES])
        yield q + at, node


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking nodes a with b; a label is its component's first node."""
    pairs = np.unique(np.stack([label[a], label[b]], axis=1), axis=0)
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            x = up
        return x
    for x, y in pairs.tolist():
        x, y = find(x), find(y)
        root[max(x, y)] = min(x, y)
    if root:
        old = np.array(list(root))
        moved = np.arange(len(label))
        moved[old] = [find(x) for x in old.tolist()]
        label = moved[label]
    return label


SHARD_ROW = "_g string, shard int, ids binary, vectors binary, links array<binary>, size int"


def _shard_graph(table: pa.Table) -> pa.Table:
    """One row for the vectors of a shard: their ids, unit vectors and graph."""
    order = np.argsort(table["vec_id"].to_numpy(), kind="stable")
    ids = table["vec_id"].to_numpy()[order]
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(ids), -1)[order]
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    mixed = np.random.default_rng(3).permutation(len(ids))  # neighbours in order must not be neighbours in the graph
    ids, vectors = ids[mixed], vectors[mixed]
    graph = Graph.build(vectors.astype(np.float32))
    return pa.table({
        "_g": [table["_g"][0].as_py()], "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
        "ids": [ids.astype(np.int64).tobytes()], "vectors": [vectors.tobytes()],
        "links": [[x.tobytes() for x in graph.layers]], "size": pa.array([len(ids)], pa.int32())})


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows with the same label are linked when the cosine of their embeddings is at least
    ``least``. n_links counts a vector's links, component_id is the smallest vec_id reachable
    over links, and kept marks that vector.

    Rows whose label or vec_id is null link with nothing, nor do embeddings that are null,
    empty or zero or hold a null or a non-finite number, or that differ in length. Rows that
    repeat a vec_id are linked like others and get the same component.
    """
    size = F.size("embedding")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (size > 0)
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                                        F.concat_ws(":", F.col("label").cast("string"), size).alias("_g"))
    counts = rows.groupBy("_g").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    shards = written(
        rows.join(counts, "_g").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))
        .select("_g", "shard", "vec_id", "embedding").groupBy("_g", "shard").applyInArrow(_shard_graph, SHARD_ROW),
        "near_vectors")

    def search(batches):
        for b in batches:
            for r in b.to_pylist():
                ids, query_ids = (np.frombuffer(r[k], np.int64) for k in ("ids", "query_ids"))
                exact = np.frombuffer(r["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(r["queries"]).reshape(len(query_ids), -1)
                graph = Graph(exact.astype(np.float32),
                              [np.frombuffer(x, np.int32).reshape(len(ids), -1) for x in r["links"]])
                found = np.zeros(len(query_ids), np.int64)
                label = np.arange(len(query_ids) + len(ids))
                for q, node in look_up(graph, exact, queries, least):
                    if r["shard"] == r["query_shard"]:
                        q, node = q[q != node], node[q != node]
                    found += np.bincount(q, minlength=len(found))
                    label = _merge(label, q, node + len(query_ids))
                everyone = np.concatenate([query_ids, ids])
                yield pa.record_batch([
                    pa.array(everyone), pa.array(np.concatenate([found, np.zeros(len(ids), np.int64)])),
                    pa.array(everyone[label])], ["vec_id", "n_links", "near"])
    asked = shards.select("_g", F.col("shard").alias("query_shard"), F.col("ids").alias("query_ids"),
                          F.col("vectors").alias("queries"))
    answers = written(
        shards.join(asked, "_g").repartition("_g", "shard", "query_shard")
        .mapInArrow(search, "vec_id long, n_links long, near long"), "near_vectors")
    links = answers.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(answers, "vec_id", "near").withColumnRenamed("node", "vec_id")
    out = vectors.select("vec_id").join(links, "vec_id", "left").join(components, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                      component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of at least 0.93."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
