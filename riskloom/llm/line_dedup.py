"""Removing boilerplate: lines that are spread over many different sites. Uses only built-in functions.

Every line's sites are counted with a HyperLogLog sketch, whose size is bounded however common the line is. Only lines
whose estimate is too close to the limit to be trusted have their sites counted exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import DOC_ID, SOURCE, deduplicate_by_id
from riskloom.llm.lines import hash_lines, remove_lines
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.sources.scratch import materialize_columnar


@dataclass(frozen=True)
class BoilerplateConfig:
    """A line on at least ``min_sites`` sites is boilerplate. Case and the amount of white space do not matter.

    With ``keep_first`` the document with the smallest id keeps such a line, so that an article which many sites carry
    does not vanish from the corpus. A sketch has ``2 ** sketch_bits`` registers, and an estimate within
    ``doubt`` standard errors of the limit is checked.
    """

    min_sites: int = 10
    keep_first: bool = False
    sketch_bits: int = 10
    doubt: float = 6.0

    @property
    def margin(self) -> int:
        return math.ceil(
            self.doubt * self.min_sites * 1.04 / math.sqrt(2**self.sketch_bits)
        )


@dataclass(frozen=True)
class BoilerplateDetector:
    """The boilerplate of a corpus whose ``source`` column names each document's site.

    A null source is no site, but its documents lose boilerplate like any other. Blank lines are never counted or
    removed, and a null text stays null. Other awkward rows are treated as ``documents`` describes.
    """

    docs: DataFrame
    removals: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, rules: BoilerplateConfig = BoilerplateConfig()
    ) -> BoilerplateDetector:
        docs = deduplicate_by_id(docs)
        lines = materialize_columnar(hash_lines(docs))
        marked = join_lookups(
            lines,
            Lookup.of(
                find_boilerplate_lines(lines, rules).select("line_hash", "first"),
                "line_hash",
            ),
        )
        goes = (
            F.col("first") != F.col(DOC_ID)
            if rules.keep_first
            else F.col("first").isNotNull()
        )
        removals = marked.groupBy(DOC_ID).agg(
            F.count("*").alias("n_lines"),
            F.collect_list(F.when(goes, F.col("position"))).alias("positions"),
        )
        return cls(docs, materialize_columnar(removals))

    def report(self) -> DataFrame:
        """Per document: ``n_lines`` that are not blank, ``n_removed`` of them, and the ``text`` that is left."""
        texts = remove_lines(
            self.docs.select(DOC_ID, "text"),
            self._changed().withColumn("rejected", F.lit(False)),
        )
        counts = self.removals.select(
            DOC_ID, "n_lines", F.size("positions").cast("bigint").alias("n_removed")
        )
        joined = texts.join(Lookup.of(counts, DOC_ID).hinted, DOC_ID, "left")
        return joined.select(DOC_ID, "n_lines", "n_removed", "text").fillna(
            0, ["n_lines", "n_removed"]
        )

    def cleaned(self) -> DataFrame:
        """The documents with all their columns and without their boilerplate. Those that had nothing else go."""
        return remove_lines(
            self.docs,
            self._changed().withColumn(
                "rejected", F.size("positions") == F.col("n_lines")
            ),
        )

    def _changed(self) -> DataFrame:
        return self.removals.filter(F.size("positions") > 0)


def find_boilerplate_lines(
    lines: DataFrame, rules: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Of ``hashed_lines``, each ``line_hash`` that reaches the limit: ``n_sites``, ``is_exact`` and ``first`` id."""
    sketches = lines.groupBy("line_hash").agg(
        F.hll_sketch_agg(
            F.when(F.col(SOURCE).isNotNull(), F.xxhash64(SOURCE)), rules.sketch_bits
        ).alias("sites"),
        F.min(DOC_ID).alias("first"),
    )
    estimated = sketches.select(
        "line_hash", "first", F.hll_sketch_estimate("sites").alias("n_sites")
    )
    estimated = materialize_columnar(
        estimated.filter(F.col("n_sites") >= rules.min_sites - rules.margin)
    )
    is_close = F.col("n_sites") <= rules.min_sites + rules.margin

    close = Lookup.of(
        estimated.filter(is_close).select("line_hash", "first"), "line_hash"
    )
    counted = (
        join_lookups(lines.select("line_hash", SOURCE), close)
        .filter("first IS NOT NULL")
        .groupBy("line_hash", "first")
    )
    counted = counted.agg(F.count_distinct(SOURCE).alias("n_sites")).filter(
        F.col("n_sites") >= rules.min_sites
    )
    clear = estimated.filter(~is_close)
    return clear.withColumn("is_exact", F.lit(False)).unionByName(
        counted.withColumn("is_exact", F.lit(True))
    )
