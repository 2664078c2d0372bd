"""Learn which path templates to block on each host from labelled URLs, using only DataFrame operations.

Each host's paths form a prefix tree with one level per segment, which is generalised top-down:

- Numbers and long hexadecimal ids within a segment are replaced with ``{n}`` and ``{id}``.
- A segment that is infrequent under its parent is treated as a variable and replaced with the wildcard ``*``.
- Frequent siblings with statistically indistinguishable bad-page rates are merged into one branch, ``{first..last}``,
  and their subtrees are learned together. A sibling with too few labels to test is not merged.

A template is a complete generalised path. It is rejected if its bad-page rate, smoothed towards the global rate over
labelled pages, is high. Page counts are pre-aggregated by path pattern before any shuffle, nothing is collected per
host, and every join either broadcasts a side measured to be small or salts its hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    least,
    lit,
    regexp_replace,
    split,
    try_divide,
    when,
)

from twofold.functions.columns import column
from twofold.llm.staging import staged
from twofold.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    match_longest_rule,
    url_host,
    url_path,
)
from twofold.operators.joins import lookup_join

_BRANCH_KEYS = ["host", "template", "segment"]
_POOL_KEYS = ["host", "template", "band"]
_COUNT_COLS = ("n_pages", "n_labelled", "n_bad")
_LEVELS_PER_PLAN = 8


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for generalising paths and classifying templates.

    Attributes:
        min_pages: minimum page count for a segment under its parent. Rarer segments become wildcards.
        min_labelled: minimum number of labelled pages for a branch to be merged.
        bands: number of equal-width bins of bad-page rate. Siblings in the same bin are pooled.
        max_deviation: maximum distance from the pooled rate, in standard errors, for a branch to be merged.
        smoothing: weight, in pages, of the global bad-page rate used as the prior for a template's purity.
        min_purity: smoothed bad-page rate at or above which a template is rejected.
        max_depth: if set, segments beyond this depth collapse into a single ``**`` wildcard. Otherwise depth is
            unlimited, at the cost of a few Spark jobs for each level where a branch has at least ``min_pages`` pages.
    """

    min_pages: int = 5
    min_labelled: int = 3
    bands: int = 4
    max_deviation: float = 2.0
    smoothing: float = 4.0
    min_purity: float = 0.8
    max_depth: int | None = None


@dataclass(frozen=True)
class TemplateTree:
    """A fitted template tree, stored as materialized tables.

    ``levels`` has one lookup table per depth, mapping a host, ``template`` prefix and ``segment`` to a ``branch``.
    ``templates`` has each host's complete templates with their counts, ``purity`` and ``rejected`` flag.
    """

    levels: Sequence[DataFrame]
    templates: DataFrame
    max_depth: int | None = None

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[Rule] = (),
        id_col: str = "page_id",
        url_col: str = "url",
    ) -> DataFrame:
        """Classify every row by the longest matching rule, falling back to the tree if no rule matches.

        Rows with null or duplicate ids are kept. A URL that is null or has no ``://`` gets an empty host and path.
        Templates with no labelled pages are allowed. Ties between rules go to the first one listed. Other columns are
        ignored, and empty input returns no rows.

        Returns:
            ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` (null if unknown).
        """
        df = pages.select(
            column(id_col).alias("page_id"), *_extract_host_and_path(url_col)
        ).withColumns(_init_template_columns())
        for depth, level in enumerate(self.levels):
            if depth and depth % _LEVELS_PER_PLAN == 0:
                df = staged(df, "descended-pages")
            df = _extend_templates(df, level, depth, "page_id")
        template_lookup = self.templates.select(
            "host", "template", "purity", "rejected"
        )
        finalized = _finalize_templates(df, len(self.levels), self.max_depth)
        df = lookup_join(
            finalized, template_lookup, ["host", "template"], "page_id", "left"
        )
        result = df.withColumn(
            "rule", match_longest_rule(col("host"), col("path"), rules)
        )
        verdict = coalesce(
            "rule.verdict", when(col("rejected"), BLOCK).otherwise(ALLOW)
        ).alias("verdict")
        return result.select(
            "page_id",
            "host",
            "path",
            col("rule.name").alias("rule"),
            verdict,
            "template",
            "purity",
        )


def fit_template_tree(
    pages: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    url_col: str = "url",
    bad_col: str = "bad",
) -> TemplateTree:
    """Fit a template tree on all rows. ``bad_col`` is true or false for labelled pages and null otherwise.

    Rows are not deduplicated. Empty or unlabelled input produces a tree that rejects nothing.
    """
    is_bad = column(bad_col).cast("boolean").alias("bad")
    parsed = pages.select(*_extract_host_and_path(url_col), is_bad).withColumns(
        _init_template_columns()
    )
    counts = (
        count("*").alias("n_pages"),
        count("bad").alias("n_labelled"),
        count_if("bad").alias("n_bad"),
    )
    patterns = staged(
        parsed.groupBy("host", "template", "segments").agg(*counts), "path-shapes"
    )
    (global_rate,) = patterns.agg(
        try_divide(F.sum("n_bad"), F.sum("n_labelled"))
    ).first()

    levels = []
    while (depth := len(levels)) != settings.max_depth and _can_branch(
        patterns, depth, settings
    ):
        levels.append(
            staged(
                _find_branches(
                    patterns.withColumn("segment", get("segments", depth)), settings
                ),
                "branches",
            )
        )
        patterns = staged(
            _extend_templates(patterns, levels[-1], depth, "segments"), "path-shapes"
        )

    purity = (col("n_bad") + settings.smoothing * (global_rate or 0.0)) / (
        col("n_labelled") + settings.smoothing
    )
    templates = (
        _finalize_templates(patterns, len(levels), settings.max_depth)
        .groupBy("host", "template")
        .agg(*_sum_counts())
    )
    scored = templates.withColumn("purity", when(col("n_labelled") > 0, purity))
    is_rejected = coalesce(col("purity") >= settings.min_purity, lit(False))
    return TemplateTree(
        levels,
        staged(scored.withColumn("rejected", is_rejected), "templates"),
        settings.max_depth,
    )


def _extract_host_and_path(url_col: str) -> list[Column]:
    return [url_host(url_col).alias("host"), url_path(url_col).alias("path")]


def _init_template_columns() -> dict[str, Column]:
    without_ids = regexp_replace("path", r"\p{XDigit}[\p{XDigit}-]{15,}", "{id}")
    pattern = regexp_replace(without_ids, "[0-9]+", "{n}")
    return {"segments": array_remove(split(pattern, "/"), ""), "template": lit("")}


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLS]


def _can_branch(patterns: DataFrame, depth: int, settings: TemplateSettings) -> bool:
    """Return whether any branch has enough pages beyond ``depth`` for a child segment to be frequent."""
    branch_counts = (
        patterns.where(F.size("segments") > depth)
        .groupBy("host", "template")
        .agg(*_sum_counts())
    )
    return not branch_counts.where(col("n_pages") >= settings.min_pages).isEmpty()


def _find_branches(patterns: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Map each frequent segment of one level to its ``branch``, merging siblings with similar bad-page rates."""
    segment_counts = (
        patterns.where(col("segment").isNotNull())
        .groupBy(*_BRANCH_KEYS)
        .agg(*_sum_counts())
    )
    bad_rate = try_divide("n_bad", "n_labelled")
    band = least(floor(bad_rate * settings.bands), lit(settings.bands - 1))
    frequent = segment_counts.where(col("n_pages") >= settings.min_pages)
    binned = staged(
        frequent.withColumn(
            "band", when(col("n_labelled") >= settings.min_labelled, band)
        ),
        "segments",
    )

    pools = binned.where(col("band").isNotNull()).groupBy(*_POOL_KEYS)
    pools = pools.agg(
        try_divide(F.sum("n_bad"), F.sum("n_labelled")).alias("pooled"),
        format_string("{%s..%s}", F.min("segment"), F.max("segment")).alias("merged"),
        count("*").alias("n_branches"),
    )
    variance = try_divide(col("pooled") * (1 - col("pooled")), "n_labelled")
    is_similar = (bad_rate - col("pooled")) ** 2 <= settings.max_deviation**2 * variance
    joined = lookup_join(
        binned, pools.where(col("n_branches") > 1), _POOL_KEYS, "segment", "left"
    )
    return joined.select(
        *_BRANCH_KEYS,
        when(is_similar, col("merged")).otherwise(col("segment")).alias("branch"),
    )


def _extend_templates(
    df: DataFrame, level: DataFrame, depth: int, salt_col: str
) -> DataFrame:
    """Append the branch for the segment at ``depth`` to each row's ``template``. Shorter paths are unchanged."""
    joined = lookup_join(
        df.withColumn("segment", get("segments", depth)),
        level,
        _BRANCH_KEYS,
        salt_col,
        "left",
    )
    branch = when(col("segment").isNotNull(), coalesce("branch", lit("*")))
    return joined.withColumn("template", concat_ws("/", "template", branch)).drop(
        "segment", "branch"
    )


def _finalize_templates(df: DataFrame, depth: int, max_depth: int | None) -> DataFrame:
    """Complete each ``template`` with wildcards, since no segment beyond the learned levels is frequent."""
    size = F.size("segments")
    capped = size if max_depth is None else least(size, lit(max_depth))
    template = concat_ws(
        "/",
        "template",
        array_repeat(lit("*"), capped - depth),
        when(size > capped, "**"),
    )
    return df.withColumn("template", when(template == "", "/").otherwise(template))
