"""An exact Jaccard join of documents on word shingles, and the groups of near duplicates that it gives.

1. Documents with equal sets are represented by the one with the smallest id.
2. A set with too many shingles that nobody else has cannot link, and is left out.
3. The rest enter the pigeonhole index of :mod:`rankflow.llm.segments`, which yields the candidates.
4. Those that their sizes and bit sketches allow are verified on their words, not on hashes.

Everywhere a null, empty or blank text has the empty set and links with nothing, and long texts count whole. Rows
that share a ``doc_id`` are one document, with the largest of their sets. Rows without one take no part, and other
columns are ignored.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rankflow.functions.columns import alias_columns
from rankflow.llm.components import connected_components
from rankflow.llm.segments import SimilarityConfig, select_probe_lists, posting_list_key
from rankflow.llm.shingles import (
    SKETCH_WORDS,
    parity_sketch,
    shingle_hashes,
    shingle_set,
)
from rankflow.llm.sieve import Postings, find_shared_postings
from rankflow.llm.tasks import Batches, chunk_batches, select_id_and_text, map_batches
from rankflow.operators.joins import (
    broadcast_if_small,
    join_dimension,
    prefilter_by_keys,
    union_with_tag,
    union_all,
)
from rankflow.operators.partitioning import repartition_if_small
from rankflow.sources.scratch import materialize

MAX_SHORT_LIST_SIZE = 32


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that it reaches by links.

    A large group of near copies does not cost all its pairs. Each set is first compared with the most typical set of
    each of its lists, which unites most of a group; after that only candidates in different components are verified.
    """
    return _SimilarityJoin(docs, similarity).groups().drop("n_rows")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """All links between different sets, and which set each document has.

    A link is ``a`` < ``b``, ``intersection`` and ``union``. Both ends are a ``class_id`` of the second table, which
    has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set.
    """
    join = _SimilarityJoin(docs, similarity)
    nothing_known = docs.sparkSession.range(0).selectExpr(
        "id AS node", "id AS component"
    )
    return join.verify(join.candidates_across(nothing_known)), join.members().drop(
        "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """``docs`` with all their columns and one row of each group: one with its smallest id. Rows without id stay."""
    groups = (
        _SimilarityJoin(docs, similarity)
        .groups()
        .withColumn("stays", F.expr("doc_id = component_id"))
    )
    affected = materialize(
        groups.filter("NOT stays OR n_rows > 1").select("doc_id", "stays"), "duplicates"
    )
    total, repeated = affected.agg(F.count("*"), F.count_if("stays")).first()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    kept = join_dimension(
        rows,
        broadcast_if_small(affected.select("doc_id"), total),
        "doc_id",
        "left_anti",
    )
    if repeated:
        ids = broadcast_if_small(affected.filter("stays").select("doc_id"), repeated)
        kept = kept.union(
            join_dimension(rows, ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return kept.select("row.*")


class _SimilarityJoin:
    """The index over one table of documents. A set's ``id`` is that of the document which represents it."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        texts = repartition_if_small(
            select_id_and_text(docs).filter("doc_id IS NOT NULL")
        ).withColumn("variant", F.xxhash64("text"))
        self.documents = materialize(
            _summarize_shingle_sets(texts, similarity.width), "shingle-sets"
        )
        representative = F.min("doc_id").alias("id"), F.min_by(
            "variant", "doc_id"
        ).alias("variant")
        self.classes = (
            self.documents.filter("size > 0")
            .groupBy("owner", "check", "size")
            .agg(*representative)
        )
        self.sets = materialize(self._linkable(texts), "linkable-sets")

        keys = ["id", "variant"]
        texts = texts.withColumnRenamed("doc_id", "id")
        wanted = join_dimension(
            prefilter_by_keys(texts, self.sets, "id"),
            self.sets.select(keys),
            keys,
            "left_semi",
        )
        self.texts = materialize(
            _with_sketch(wanted.dropDuplicates(["id"]), similarity.width),
            "linkable-texts",
        )
        shared = find_shared_postings(
            repartition_if_small(self.texts.drop("sketch")),
            similarity.postings,
            2 * _total_size(self.sets),
        )
        postings = join_dimension(
            shared.withColumnRenamed("owner", "id"), self.sets.drop("variant"), "id"
        )
        self.postings = materialize(postings, "postings")

        # The most typical set has the fewest shingles of its own for its size; a hash settles ties alike in all lists.
        pivot = F.min_by(
            "id", F.expr("shiftleft(size * 1024 DIV reach, 32) + hash(id)")
        ).alias("pivot")
        lists = self.postings.groupBy(posting_list_key()).agg(
            F.count("*").alias("length"), pivot
        )
        self.probes = materialize(
            select_probe_lists(self.postings, lists, similarity), "probes"
        )

    def groups(self) -> DataFrame:
        """Each document with its ``component_id`` and its number of rows."""
        with_pivots = materialize(
            _distinct_pairs(self.candidates_with_pivots()), "pivot-pairs"
        )
        components = connected_components(self.verify(with_pivots))
        # A pair that was compared and still lies in different components is known not to link.
        untried = _distinct_pairs(self.candidates_across(components)).join(
            with_pivots, ["a", "b"], "left_anti"
        )
        further = materialize(self.verify(untried), "links")
        if not further.isEmpty():
            components = connected_components(
                union_all(further, components.toDF("a", "b"))
            )
        members = join_dimension(
            self.members(), components.toDF("class_id", "component"), "class_id"
        )
        return members.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, class_id) AS component_id",
            "n_rows",
        )

    def members(self) -> DataFrame:
        """Each document with its number of rows and its set's ``class_id``; an empty set is a class of its own."""
        classed = join_dimension(
            self.documents,
            self.classes.select("owner", "check", "id"),
            ["owner", "check"],
        )
        return classed.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(id, doc_id) AS class_id", "n_rows"
        )

    def candidates_with_pivots(self) -> DataFrame:
        """Each set with the pivot of every list that it reads."""
        return self.probes.filter("id != pivot").selectExpr("id AS a", "pivot AS b")

    def candidates_across(self, components: DataFrame) -> DataFrame:
        """Each set with those in its lists that are in other components and that no bound rules out.

        The components of a list are paired first, so that no work is spent on two sets of the same one. Then the
        members of the smaller are tried against those of the larger.
        """
        members = materialize(self._in_mixed_lists(components), "list-members")
        keys = ["list", "reads", "component"]
        sketch = F.when(F.count("*") == 1, F.first("set.sketch"))
        extent = F.struct(
            *alias_columns(
                size=F.min("set.size"), reach=F.max("set.reach"), sketch=sketch
            )
        )
        group = F.struct(F.count("*").alias("members"), "reads", "component")
        groups = members.groupBy(keys).agg(*alias_columns(group=group, extent=extent))
        reading = groups.filter("reads").selectExpr(
            "list", "group AS reading", "extent AS a"
        )
        read = groups.filter("NOT reads").selectExpr(
            "list", "group AS read", "extent AS b"
        )
        meetings = join_dimension(reading, read, "list", "inner").filter(
            "reading.component != read.component"
        )

        ordered = meetings.filter(self._may_link()).withColumn(
            "small", F.least("reading", "read")
        )
        # Both joins take the same rows and columns, so one shuffle of the members and their sketches serves both.
        flat = members.select(*keys, "set.*")
        fields = "struct(id, size, reach, sketch)"
        flat = flat.filter("size IS NOT NULL AND reach IS NOT NULL")
        tried = join_dimension(
            ordered.selectExpr("list", "small.*", "greatest(reading, read) AS large"),
            flat,
            keys,
            "inner",
        )
        met = join_dimension(
            tried.selectExpr("list", "large.*", f"{fields} AS a"), flat, keys, "inner"
        )
        pairs = met.selectExpr("a", f"{fields} AS b")
        return pairs.filter(self._may_link()).selectExpr("a.id AS a", "b.id AS b")

    def verify(self, candidates: DataFrame) -> DataFrame:
        """The distinct candidates that link, with the sizes of their ``intersection`` and ``union``."""
        pairs = _distinct_pairs(candidates)
        for end in "ab":
            pairs = join_dimension(
                pairs,
                self.texts.selectExpr(f"id AS {end}", f"binary(text) AS text_{end}"),
                end,
                "inner",
            )
        return map_batches(
            pairs,
            partial(_verify_candidates, self.similarity),
            "a long, b long, intersection long, union long",
        )

    def _in_mixed_lists(self, components: DataFrame) -> DataFrame:
        """The sets that read, or are in, a list where different components meet. Only long lists need sketches."""
        postings = self.postings.select("*", posting_list_key())
        roles = union_with_tag({True: self.probes, False: postings}, "reads").select(
            "list", "reads", "id", "size", "reach"
        )
        placed = join_dimension(roles, components.toDF("id", "known"), "id").withColumn(
            "component", F.coalesce("known", "id")
        )
        mixed = F.bool_or("reads") & (F.min("component") != F.max("component"))
        lists = (
            placed.groupBy("list")
            .agg(*alias_columns(mixed=mixed, long=F.count("*") > MAX_SHORT_LIST_SIZE))
            .filter("mixed")
        )
        members = join_dimension(
            join_dimension(placed, lists, "list", "inner"),
            self.texts.select("id", "sketch"),
            "id",
        )
        described = F.struct(
            "id",
            "size",
            "reach",
            F.when(F.col("long"), F.col("sketch")).alias("sketch"),
        )
        return members.select("list", "reads", "component", described.alias("set"))

    def _may_link(self) -> Column:
        """Whether ``a`` and ``b`` reach each other's size, and their sketches differ in few enough bits."""
        bits = F.expr(
            " + ".join(
                f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
                for word in range(SKETCH_WORDS)
            )
        )
        close = F.coalesce(
            bits <= self.similarity.max_difference("a.size", "b.size"), F.lit(True)
        )
        return F.expr("a.size <= b.reach AND b.size <= a.reach") & close

    def _linkable(self, texts: DataFrame) -> DataFrame:
        """The sets that share enough of their shingles for some partner, with the ``reach`` that this leaves them."""
        postings_of = partial(_shingle_postings, self.similarity.width)
        shingles = find_shared_postings(
            texts.select("text"), postings_of, _total_size(self.documents)
        )
        counted = self.classes.join(shingles.groupBy("owner").count(), "owner")
        sets = counted.select(
            "id",
            "variant",
            "size",
            self.similarity.reach("size", "count").alias("reach"),
        )
        return sets.filter(f"100 * reach >= {self.similarity.percent} * size")


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _total_size(sets: DataFrame) -> int:
    return sets.agg(F.sum("size")).first()[0] or 0


def _fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Two rows of 64-bit numbers, with a column for each set."""
    return (
        np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64).reshape(-1, 2).T
    )


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Per ``doc_id``: its set's ``size`` and fingerprint (``owner``, ``check``), its ``variant`` and ``n_rows``."""

    def describe(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            sets = shingle_hashes(chunk["text"], width)
            columns = [
                chunk["doc_id"],
                np.array([len(shingles) for shingles in sets]),
                *_fingerprints(sets),
            ]
            yield pa.record_batch(
                [*columns, chunk["variant"]],
                ["doc_id", "size", "owner", "check", "variant"],
            )

    rows = map_batches(
        texts, describe, "doc_id long, size long, owner long, check long, variant long"
    )
    documents = rows.groupBy("doc_id").agg(
        *alias_columns(set=F.max(F.struct(*rows.columns[1:])), n_rows=F.count("*"))
    )
    return documents.select("doc_id", "set.*", "n_rows")


def _with_sketch(texts: DataFrame, width: int) -> DataFrame:
    def add(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            yield chunk.append_column(
                "sketch",
                pa.array(map(parity_sketch, shingle_hashes(chunk["text"], width))),
            )

    return map_batches(
        texts.select("id", "text"), add, "id long, text string, sketch array<long>"
    )


def _shingle_postings(width: int, chunk: pa.RecordBatch) -> Postings:
    """Every shingle as a posting. Its owner is the set, so that copies do not seem to share anything."""
    sets = shingle_hashes(chunk["text"], width)
    distinct = dict(zip(_fingerprints(sets)[0].tolist(), sets))
    owners = np.repeat(
        list(distinct), [len(shingles) for shingles in distinct.values()]
    )
    return Postings(
        np.concatenate(list(distinct.values())), owners, np.zeros(len(owners), np.int32)
    )


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    shingles_of = lru_cache(maxsize=4)(partial(shingle_set, width=similarity.width))
    for batch in batches:
        sizes = np.empty((2, batch.num_rows), np.int64)
        for row, texts in enumerate(zip(batch["text_a"], batch["text_b"])):
            first, second = (shingles_of(text.as_py()) for text in texts)
            common = len(first & second)
            sizes[:, row] = common, len(first) + len(second) - common
        pairs = pa.record_batch(
            {
                "a": batch["a"],
                "b": batch["b"],
                "intersection": sizes[0],
                "union": sizes[1],
            }
        )
        yield pairs.filter(100 * sizes[0] >= similarity.percent * sizes[1])
