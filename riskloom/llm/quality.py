"""Quality rules: the template lines of each host are removed, and documents with little else are rejected.

A line is part of a host's template, such as a menu or a footer, if many of the host's documents have it. Documents
also fail if they are very short or mostly repeat themselves. Uses only built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import (
    DOC_ID,
    SOURCE,
    TEXT,
    text_or_empty,
    deduplicate_by_id,
)
from riskloom.llm.lines import (
    NON_SPACE,
    hash_lines,
    let,
    normalize_line,
    remove_lines,
    split_lines,
)
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.sources.scratch import materialize_columnar

SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityConfig:
    """The limits. Lines are compared without regard to case, the amount of white space or the values of numbers."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is template in more than this many of a host's documents ...
    max_line_documents: int = 10
    # ... or, which matters on small hosts, in more than this share of them and in at least the given number.
    max_line_share: float = 0.5
    min_line_documents: int = 4
    # A document is depleted if its other lines hold less than this share of its characters, or fewer than these.
    min_kept_share: float = 0.5
    min_kept_chars: int = 100


@dataclass(frozen=True)
class QualityFilter:
    """The rules applied to a corpus whose ``source`` column names each document's host.

    A document with a null source has no host and loses no lines. A null text has no words and fails. A line counts
    once per document, and blank lines never. Other awkward rows are treated as ``documents`` describes.
    """

    docs: DataFrame
    removals: DataFrame
    rules: QualityConfig

    @classmethod
    def of(
        cls, docs: DataFrame, rules: QualityConfig = QualityConfig()
    ) -> QualityFilter:
        docs = deduplicate_by_id(docs)
        hosted = docs.filter(F.col(SOURCE).isNotNull())
        lines = materialize_columnar(hash_lines(hosted, _normalize_template_line))
        hosts = hosted.groupBy(F.col(SOURCE).cast("string").alias(SOURCE)).agg(
            F.count("*").alias("host_documents")
        )
        marked = join_lookups(
            lines,
            Lookup.of(_find_template_lines(lines, hosts, rules), SOURCE, "line_hash"),
        )
        goes = F.col("documents").isNotNull()
        removals = marked.groupBy(DOC_ID).agg(
            F.collect_list(F.when(goes, F.col("position"))).alias("positions"),
            F.sum(F.when(goes, F.col("chars"))).alias("template_chars"),
            F.sum("chars").alias("chars"),
        )
        left = F.col("chars") - F.col("template_chars")
        depleted = (left < rules.min_kept_share * F.col("chars")) | (
            left < rules.min_kept_chars
        )
        changed = removals.filter("template_chars > 0").withColumn("depleted", depleted)
        return cls(docs, materialize_columnar(changed), rules)

    def report(self) -> DataFrame:
        """Per document: its ``text_statistics``, what it loses to the template, and the verdicts.

        ``base_failed`` is for a text that is too short or too repetitive as it came, ``depleted`` for one of which too
        little is left, and ``kept`` for all others.
        """
        words = F.col("n_words")
        repeats = F.col("n_repeat_words")
        failed = (words < self.rules.min_words) | (
            100 * repeats > self.rules.max_repeat_percent * words
        )
        depleted = F.col("depleted").eqNullSafe(True)
        statistics = text_statistics(self.docs)
        return statistics.join(self.removals.hint("merge"), DOC_ID, "left").select(
            *statistics.columns,
            failed.alias("base_failed"),
            (~failed & ~depleted).alias("kept"),
            F.coalesce(F.array_size("positions"), F.lit(0))
            .cast("bigint")
            .alias("n_template_lines"),
            F.coalesce("template_chars", F.lit(0)).alias("template_chars"),
            depleted.alias("depleted"),
        )

    def cleaned(self) -> DataFrame:
        """The documents that are kept, with all their columns and without their template lines."""
        verdicts = self.report().select(DOC_ID, (~F.col("kept")).alias("rejected"))
        changes = verdicts.join(
            self.removals.select(DOC_ID, "positions").hint("merge"), DOC_ID, "left"
        )
        return remove_lines(
            self.docs, changes.filter("rejected OR positions IS NOT NULL")
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row, for words parted by ASCII white space:

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``, the characters that are typical of markup and code;
    - ``n_dup_lines``, the lines that have a word and equal an earlier line;
    - ``n_repeat_words``, the words within a run of three that occurs twice or more.
    """
    texts = docs.select(DOC_ID, text_or_empty().alias(TEXT))
    # Splitting at one fixed character is several times faster than splitting at a pattern.
    words = F.array_remove(
        F.split(F.regexp_replace(TEXT, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(split_lines(F.col(TEXT)), lambda line: line.rlike(NON_SPACE))
    parts = texts.select(DOC_ID, TEXT, words.alias("words"), lines.alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(TEXT, F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            F.size("words") > 3, let(F.col("words"), _count_repeated_words)
        ).otherwise(0),
    }
    return parts.select(
        DOC_ID, *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorts the 64-bit hashes of the runs with their positions, so that equal runs become neighbours."""

    def run(start: Column) -> Column:
        return F.struct(
            F.xxhash64(*(words[start + step] for step in range(3))).alias("hash"),
            start.alias("start"),
        )

    def covered(runs: Column) -> Column:
        twins = F.filter(
            F.sequence(F.lit(1), F.size(runs) - 1),
            lambda i: runs[i]["hash"] == runs[i - 1]["hash"],
        )
        positions = F.transform(
            twins,
            lambda i: F.array(
                *(
                    runs[i - back]["start"] + step
                    for back in (0, 1)
                    for step in range(3)
                )
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(
        F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), run)), covered
    )


def _normalize_template_line(line: Column) -> Column:
    return F.regexp_replace(normalize_line(line), "[0-9]+", "0")


def _find_template_lines(
    lines: DataFrame, hosts: DataFrame, rules: QualityConfig
) -> DataFrame:
    """Each ``source`` and ``line_hash`` above the limits, with its number of ``documents``."""
    documents = F.col("documents")
    counted = lines.groupBy(SOURCE, "line_hash").agg(
        F.count_distinct(DOC_ID).alias("documents")
    )
    common = materialize_columnar(
        counted.filter(
            documents >= min(rules.min_line_documents, rules.max_line_documents)
        )
    )
    on_most = (documents >= rules.min_line_documents) & (
        documents > rules.max_line_share * F.col("host_documents")
    )
    sized = join_lookups(common, Lookup.of(hosts, SOURCE))
    return sized.filter((documents > rules.max_line_documents) | on_most).drop(
        "host_documents"
    )
