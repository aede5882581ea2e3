"""Exact Jaccard similarity self-join of documents on their word shingles.

Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
distinct shingles, stored as 64-bit hashes. A text shorter than the shingle width is one shingle.

1. Compute each shingle's document frequency. Prune documents with too many unique shingles to
   match any other, and deduplicate identical sets.
2. Choose the size boundary between light and heavy sets by estimated cost, and generate each set's
   signatures (see ``set_signatures``). Any two similar sets share at least one signature.
3. Partition the sets into *cells* of bounded size, co-locating similar sets. Candidate pairs are
   never materialized. Instead, a set is replicated to another cell as a *probe* (``is_visitor``),
   where a task compares it with all of that cell's local sets at once.
4. First, probe each signature's cells with only two pivot sets, which connects a duplicate cluster
   of any size. Then, for signatures that still span several components, probe with the sets outside
   the largest component. This ensures that no edge between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.arrays import (
    to_binary_array,
    slices_by_cost,
    flatten_bytes,
    is_new,
    mix64,
    run_offsets,
    run_indices,
    ranges,
    run_sums,
    unique_counts,
)
from stallwise.llm.counting import BLOCK_BYTES, Block, BlockedCorpus
from stallwise.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    map_batches,
    checkpoint_and_cleanup,
    text_slices,
    select_texts,
    text_or_empty,
    with_prefix_sum,
)
from stallwise.llm.linking import connected_components
from stallwise.llm.set_cells import Cell
from stallwise.llm.set_signatures import (
    STEPS_PER_SIGNATURE,
    SignatureScheme,
    min_cost_boundary,
)
from stallwise.llm.words import shingle_hashes
from stallwise.operators.joins import salted_join

CELL_SHINGLES = 1 << 18

_SET_OVERHEAD = 64
_BATCH_BYTES = 4 << 20
_SIGNATURES_PER_BATCH = 1 << 20
_DOCUMENTS_SCHEMA = """
    doc_id long, text_hash long, size long, digest binary, shared binary, anchor long, prefix long,
    list_steps double, subset_steps double"""
_ENTRIES_SCHEMA = (
    "signature long, reach long, set_id long, label long, cell long, size long"
)
_LINKS_SCHEMA = "set_id long, other_id long, n_common long, n_either long"


class JaccardJoin:
    """Self-join of document shingle sets, matching on ``100 * intersection >= percent * union``.

    Null, empty and blank texts have empty sets and never match. Long texts are not truncated.
    Duplicate rows are treated like any other exact duplicates.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 80,
        shingle_words: int = 5,
        boundary: int | None = None,
        cell_shingles: int = CELL_SHINGLES,
        block_bytes: int = BLOCK_BYTES,
    ):
        """Build and partition the shingle sets. ``boundary`` overrides the cost-based choice.

        ``boundary``, ``cell_shingles`` and ``block_bytes`` affect performance only, not results.
        """
        if not 0 < percent <= 100 or shingle_words < 1:
            raise InputError(
                "the threshold must be 1 to 100 percent, and a shingle at least a word"
            )
        corpus = BlockedCorpus(select_texts(docs), block_bytes)
        doc_freqs = corpus.count(partial(_document_frequencies, width=shingle_words))
        build_records = partial(
            _build_set_records, width=shingle_words, scheme=SignatureScheme(percent)
        )
        set_records = corpus.with_counts([doc_freqs], build_records, _DOCUMENTS_SCHEMA)
        key_cols = {"row": F.monotonically_increasing_id(), "digest": F.hex("digest")}
        self._documents = checkpoint_and_cleanup(set_records.withColumns(key_cols))
        corpus.discard()
        assignments = self._placed(cell_shingles)
        self.scheme = SignatureScheme(
            percent,
            _choose_size_boundary(assignments) if boundary is None else boundary,
        )
        shared_shingles = self._documents.filter("prefix > 0").selectExpr(
            "row AS set_id", "shared"
        )
        self._classes = assignments.select("digest", "set_id", "class_id", "n_copies")
        self._sets = checkpoint_and_cleanup(
            assignments.select("set_id", "cell", "size").join(shared_shingles, "set_id")
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and connected component.

        ``class_id`` is the minimum id among documents with an identical set, and ``component_id``
        is the minimum id in the component, including the row's own; null only if all those ids are
        null. ``component_size`` is the component's row count. ``is_first`` flags exactly one row
        per component: the one with the minimum id, with ties broken by text hash.
        """
        labeled_classes = _with_component_labels(self._classes, self._roots())
        members = checkpoint_and_cleanup(
            salted_join(
                self._slim("prefix > 0"), labeled_classes, "digest", ["row"], "inner"
            )
        )
        component_stats = members.groupBy("label").agg(
            F.expr("min(doc_id) AS component_id"),
            F.expr("count(*) AS component_size"),
            F.expr(
                "min_by(row, struct(doc_id IS NULL, doc_id, text_hash, row)) AS first_row"
            ),
        )
        doc_cols = [*DOCUMENT_KEY, "size AS n_shingles"]
        clustered = salted_join(
            members, component_stats, "label", ["row"], "inner"
        ).selectExpr(
            *doc_cols,
            "component_id",
            "class_id",
            "component_size",
            "row = first_row AS is_first",
        )
        singletons = self._slim("prefix = 0").selectExpr(
            *doc_cols, "doc_id", "doc_id", "1L", "true"
        )
        return clustered.union(singletons)

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct sets: ``class_id``, ``other_class_id``, ``jaccard``.

        Unlike :meth:`components`, this is quadratic in the size of a near-duplicate cluster.
        """
        edges = self._links()
        for id_col in ("set_id", "other_id"):
            class_ids = self._classes.selectExpr(
                f"set_id AS {id_col}", f"class_id AS {id_col}_class"
            )
            edges = edges.join(class_ids, id_col)
        return edges.selectExpr(
            "least(set_id_class, other_id_class) AS class_id",
            "greatest(set_id_class, other_id_class) AS other_class_id",
            "n_common / n_either AS jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash``, ``class_id`` and ``n_links``.

        ``n_links`` is the number of other rows it matches directly, including exact duplicates.
        Identical sets are simply counted, but distinct sets are compared as in :meth:`pairs`.
        """
        both_directions = (
            "stack(2, set_id, other_id, other_id, set_id) AS (set_id, other_id)"
        )
        copy_counts = self._classes.selectExpr("set_id AS other_id", "n_copies")
        weighted_edges = salted_join(
            checkpoint_and_cleanup(self._links().selectExpr(both_directions)),
            copy_counts,
            "other_id",
            ["set_id"],
        )
        neighbor_counts = weighted_edges.groupBy("set_id").agg(
            F.expr("sum(n_copies) AS n_partners")
        )
        classes = self._classes.join(neighbor_counts, "set_id", "left").selectExpr(
            "digest", "class_id", "n_copies - 1 + nvl(n_partners, 0) AS n_links"
        )
        members = salted_join(
            self._slim("prefix > 0"), classes, "digest", ["row"], "inner"
        )
        singletons = self._slim("prefix = 0").selectExpr(*DOCUMENT_KEY, "doc_id", "0L")
        return members.select(*DOCUMENT_KEY, "class_id", "n_links").union(singletons)

    def _links(self) -> DataFrame:
        """Return one edge for each matching pair of distinct sets."""
        sets = self._sets.withColumn("label", F.col("set_id"))
        matches = self._meet(
            sets,
            _route_cross_cell_candidates(self._entries(sets)),
            inner=True,
            merging=False,
        )
        # Deduplicate: two sets may probe each other's cells through different signatures.
        ordered_ids = [
            "least(set_id, other_id) AS set_id",
            "greatest(set_id, other_id) AS other_id",
        ]
        return matches.selectExpr(*ordered_ids, "n_common", "n_either").distinct()

    def _slim(self, condition: str) -> DataFrame:
        return self._documents.filter(condition).select(
            *DOCUMENT_KEY, "row", "size", "digest"
        )

    def _placed(self, cell_shingles: int) -> DataFrame:
        """Deduplicate the candidate sets, sort them by minimum hash and assign them to cells."""
        set_cols = ["size", "anchor", "prefix", "list_steps", "subset_steps"]
        distinct_sets = (
            self._documents.filter("prefix > 0")
            .groupBy("digest")
            .agg(
                *(F.min(name).alias(name) for name in set_cols),
                F.expr("min(row) AS set_id"),
                F.expr("min(doc_id) AS class_id"),
                F.expr("count(*) AS n_copies"),
            )
            .withColumn("load", F.col("size") + _SET_OVERHEAD)
        )
        with_offsets = with_prefix_sum(
            distinct_sets, ["anchor", "set_id"], "load", "before"
        )
        return with_offsets.withColumn("cell", F.expr(f"before DIV {cell_shingles}"))

    def _roots(self) -> DataFrame:
        """Map each non-root set to its root, the minimum set id in its component."""
        singletons = self._sets.withColumn("label", F.col("set_id"))
        initial_edges = self._meet(
            singletons, _replicate_pivots(self._entries(singletons)), inner=True
        )
        roots = connected_components(
            initial_edges.selectExpr("set_id AS node", "other_id AS other")
        )

        labeled_sets = checkpoint_and_cleanup(_with_component_labels(self._sets, roots))
        routes = checkpoint_and_cleanup(
            _route_cross_cell_candidates(self._entries(labeled_sets))
        )
        if routes.isEmpty():
            return roots
        remaining_edges = self._meet(labeled_sets, routes, inner=False).select(
            "set_id", "other_id"
        )
        return connected_components(roots.union(remaining_edges).toDF("node", "other"))

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Explode each set into one row per signature."""
        scheme = self.scheme

        def enumerate_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in batches:
                sizes = batch["size"].to_numpy()
                costs = np.where(sizes <= scheme.boundary, sizes * sizes, sizes)
                for chunk in slices_by_cost(costs, _SIGNATURES_PER_BATCH):
                    raw, n_bytes = flatten_bytes(batch["shared"][chunk])
                    set_indices, *signature_cols = scheme.signatures(
                        raw.view(np.uint64), n_bytes // 8, sizes[chunk]
                    )
                    rows = batch[chunk].drop_columns("shared").take(set_indices)
                    yield dict(
                        zip(
                            ["signature", "reach", *rows.column_names],
                            signature_cols + rows.columns,
                        )
                    )

        return map_batches(sets, enumerate_signatures, _ENTRIES_SCHEMA)

    def _meet(
        self, sets: DataFrame, routes: DataFrame, inner: bool, merging: bool = True
    ) -> DataFrame:
        """Match probes against their ``host`` cell. With ``inner``, also self-join each cell."""
        scheme = self.scheme

        def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, cell_chunks in groupby(
                _split_batches_by_cell(batches), lambda chunk: chunk["cell"][0].as_py()
            ):
                for is_probe, chunks in groupby(
                    cell_chunks, lambda chunk: chunk["is_visitor"][0].as_py()
                ):
                    if is_probe:
                        yield from map(cell.links_of, chunks)
                    else:
                        cell = Cell(pa.Table.from_batches(chunks), scheme, merging)
                if inner:
                    yield cell.inner_links()

        local_sets = (
            sets
            if inner
            else sets.join(routes.selectExpr("host AS cell"), "cell", "semi")
        )
        probes = sets.drop("cell").join(
            routes.withColumnRenamed("host", "cell"), "set_id"
        )
        combined = local_sets.withColumn("is_visitor", F.lit(False)).unionByName(
            probes.withColumn("is_visitor", F.lit(True))
        )
        partitioned = combined.repartition("cell").sortWithinPartitions(
            "cell", "is_visitor", "set_id"
        )
        return map_batches(partitioned, find_matches, _LINKS_SCHEMA)


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all its columns.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    representatives = (
        JaccardJoin(docs, percent, shingle_words).components().filter("is_first")
    )
    # A single non-null join key lets the join and the deduplication share a shuffle.
    keys_to_keep = checkpoint_and_cleanup(
        representatives.select(F.concat_ws(":", *DOCUMENT_KEY).alias("key"))
    )
    join_key = F.concat_ws(
        ":", F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), join_key.alias("key"))
    return (
        keyed_docs.join(keys_to_keep, "key", "semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _shingle_sets(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, each document's indices into them, and the set sizes."""
    hashes, shingles_per_doc = shingle_hashes(
        block.vocabulary[block.words], block.per_text, width
    )
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    doc_indices, shingle_ids = np.divmod(
        unique_counts(run_indices(shingles_per_doc) << 32 | shingle_ids)[0], 1 << 32
    )
    return (
        unique_hashes,
        shingle_ids,
        np.bincount(doc_indices, minlength=len(shingles_per_doc)),
    )


def _document_frequencies(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, shingle_ids, _ = _shingle_sets(block, width)
    return unique_hashes, np.bincount(shingle_ids)


def _build_set_records(
    block: Block, counts: list[np.ndarray], width: int, scheme: SignatureScheme
) -> Columns:
    """Return each document's set size and, for candidates, its shared shingles, rarest first."""
    unique_hashes, shingle_ids, sizes = _shingle_sets(block, width)
    frequencies = counts[0][shingle_ids]
    n_shared = run_sums(frequencies > 1, sizes)
    prefix_lengths = scheme.prefix_lengths(sizes, n_shared)
    n_shared[prefix_lengths == 0] = 0
    shared_indices = np.flatnonzero(
        (frequencies > 1) & np.repeat(prefix_lengths > 0, sizes)
    )
    min_hashes = np.append(unique_hashes[shingle_ids[shared_indices]], np.uint64(0))[
        run_offsets(n_shared)[:-1]
    ]
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], run_indices(n_shared)))
    ]
    shared_hashes = unique_hashes[shingle_ids[shared_indices]]
    digests = np.stack(
        [
            run_sums(hashes[shingle_ids], sizes)
            for hashes in (unique_hashes, mix64(unique_hashes))
        ],
        1,
    )
    n_other_docs = (
        frequencies[shared_indices[ranges(run_offsets(n_shared)[:-1], prefix_lengths)]]
        - 1.0
    )
    list_steps = run_sums(n_other_docs, prefix_lengths)
    return {
        **{name: block.documents.field(name) for name in DOCUMENT_KEY},
        "size": sizes,
        "digest": to_binary_array(digests.ravel(), np.full(len(sizes), 2)),
        "shared": to_binary_array(shared_hashes, n_shared),
        "anchor": min_hashes.view(np.int64),
        "prefix": prefix_lengths,
        "list_steps": list_steps,
        "subset_steps": (list_steps**2 - run_sums(n_other_docs**2, prefix_lengths)) / 2,
    }


def _choose_size_boundary(sets: DataFrame) -> int:
    """Choose the light/heavy size boundary with the lowest estimated cost.

    A posting list's length is its shingle's frequency, and the two shingles in a subset are assumed
    independent. Only one row per distinct size is collected to the driver: fewer than
    ``sqrt(2 * n)`` rows for ``n`` shingles in total.
    """
    sum_exprs = (
        "prefix * (prefix + 1) / 2",
        "subset_steps",
        "prefix",
        "list_steps",
        "n_copies",
    )
    by_size = (
        sets.groupBy("size").agg(*(F.sum(F.expr(expr)) for expr in sum_exprs)).toArrow()
    )
    sizes, n_subsets, subset_steps, n_lists, list_steps, n_documents = np.array(
        by_size.sort_by("size").columns, float
    )
    light_costs = STEPS_PER_SIGNATURE * n_subsets + subset_steps / n_documents.sum()
    return min_cost_boundary(
        sizes, light_costs, STEPS_PER_SIGNATURE * n_lists + list_steps
    )


def _with_component_labels(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("label", F.coalesce("root", "set_id")).drop("root")


def _replicate_pivots(entries: DataFrame) -> DataFrame:
    """Route two pivot sets per signature to the other cells containing that signature.

    One is the most representative set (highest ``reach / size``); the other is sampled by hash.
    """
    ranks = {"typical": "reach / size", "drawn": "xxhash64(signature, set_id)"}
    cell_pivots = entries.groupBy("signature", "cell").agg(
        *(F.expr(f"max_by(set_id, {rank}) AS {name}") for name, rank in ranks.items()),
        *(F.expr(f"max({rank}) AS {name}_rank") for name, rank in ranks.items()),
    )
    cell_pivots = checkpoint_and_cleanup(cell_pivots)
    global_pivots = cell_pivots.groupBy("signature").agg(
        F.expr("count(*) AS n_cells"),
        *(F.expr(f"max_by({name}, {name}_rank) AS {name}_pivot") for name in ranks),
    )
    routes = cell_pivots.join(
        global_pivots.filter("n_cells > 1"), "signature"
    ).selectExpr(
        "cell AS host",
        "explode(array_except(array(typical_pivot, drawn_pivot), array(typical, drawn))) AS set_id",
    )
    return routes.distinct()


def _route_cross_cell_candidates(entries: DataFrame) -> DataFrame:
    """Return the routes that co-locate all candidate pairs with different labels and cells.

    Candidates share a signature and pass the size filter (``reach``). Sets with a signature's most
    common label are not replicated; all other sets probe their cells. For any other pair, the set
    in the lower-numbered cell is the probe.
    """
    label_counts = entries.groupBy("signature", "label").count().groupBy("signature")
    signature_stats = label_counts.agg(
        F.expr("max_by(label, count) AS main"), F.expr("count(*) AS n_labels")
    )
    multi_label_entries = entries.join(
        checkpoint_and_cleanup(signature_stats.filter("n_labels > 1")), "signature"
    )
    multi_label_entries = checkpoint_and_cleanup(
        multi_label_entries.withColumn("is_main", F.expr("label = main"))
    )
    cell_stats = multi_label_entries.groupBy(
        "signature", F.col("cell").alias("host"), "is_main"
    ).agg(
        F.expr("min(size) AS least_size"),
        F.expr("max(reach) AS most_reach"),
        F.expr("IF(min(label) = max(label), min(label), NULL) AS only_label"),
    )
    candidates = (
        multi_label_entries.filter("NOT is_main")
        .drop("is_main")
        .join(cell_stats, "signature")
    )
    probe_condition = """IF(is_main, cell <> host, cell < host) AND NOT label <=> only_label
        AND size <= most_reach AND least_size <= reach"""
    return candidates.filter(probe_condition).select("host", "set_id").distinct()


def _split_batches_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into small chunks, each with one ``(cell, is_visitor)`` value."""
    for batch in batches:
        group_keys = batch["cell"].to_numpy() * 2 + batch["is_visitor"].to_numpy(
            zero_copy_only=False
        )
        offsets = np.append(np.flatnonzero(is_new(group_keys)), batch.num_rows)
        for group in (batch[start:end] for start, end in zip(offsets, offsets[1:])):
            yield from (
                group[rows] for rows in text_slices(group["shared"], _BATCH_BYTES)
            )
