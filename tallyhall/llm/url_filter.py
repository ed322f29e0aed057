"""URL filtering with hand-written rules and a learnt tree of path templates, using only built-in Spark functions.

Each host's paths form a tree, which is generalised top-down:

1. Numbers and identifiers in a segment are masked as ``{n}`` and ``{id}``.
2. Segments too rare among their siblings to be a section of the site are replaced by the wildcard ``*``.
3. Labelled siblings whose bad-page rate does not differ significantly from their parent's merge into that wildcard.
   Those that do differ merge with siblings of a similar rate, as ``{first..last}``. Unlabelled siblings are unchanged.

Merging branches also merges their children. Paths are traversed to any depth as long as the branch has enough pages to
split, and consecutive segments with no branch point are consumed in a single iteration.

A template is blocked if its smoothed bad-page rate is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    startswith,
    struct,
    substring_index,
    try_divide,
    when,
)

from tallyhall import files
from tallyhall.functions.text import ascii_lower
from tallyhall.llm.rows import collection_literal
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    temporary_stages,
)

# Default allowlist and blocklist. Each rule is a host followed by a path prefix.
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"(?i)(?<![a-z0-9])(?=[0-9-]{0,64}[a-f])(?=[a-f-]{0,64}[0-9])[0-9a-f][0-9a-f-]{7,63}(?![a-z0-9])"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_PARENT_KEYS = ["host", "template"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for generalising paths into templates and classifying them.

    A segment needs ``min_pages`` pages to keep its name, and ``min_labelled`` labels to be compared with its siblings
    in a z-test with critical value ``z_score``. Bad-page rates are similar if they fall in the same one of ``bands``
    equal-width buckets. A template's purity is its bad-page rate, smoothed towards ``prior`` with a pseudo-count of
    ``prior_pages``. Templates with a purity of at least ``min_purity`` are blocked.
    """

    min_pages: int = 5
    min_labelled: int = 3
    z_score: float = 2.0
    bands: int = 5
    prior: float = 0.2
    prior_pages: float = 2.0
    min_purity: float = 0.8


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """Rules such as ``example.com/en/`` as a table of ``host``, ``path`` and ``verdict``."""
    records = [
        {"host": host, "path": slash + path, "verdict": verdict}
        for verdict, rules in (("allow", allow), ("block", block))
        for host, slash, path in (rule.partition("/") for rule in rules)
    ]
    return spark.range(0, 1, 1, 1).select(
        inline(
            collection_literal(
                records, "array<struct<host: string, path: string, verdict: string>>"
            )
        )
    )


def _sum_aggregates(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Parse each page's URL into ``host``, ``path`` and ``segments``, masking numbers and identifiers in the segments."""
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    masked_path = regexp_replace(
        regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    return parsed.withColumn("segments", array_remove(split(masked_path, "/"), ""))


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``blocks`` flag. Rules are looked up once per distinct host."""
    domain = ascii_lower("host")
    prefix = coalesce("path", lit(""))
    rule_text = concat(domain, prefix)
    is_block_rule = (col("verdict") == "block").alias("blocks")
    rule = struct(
        length(rule_text).alias("length"),
        is_block_rule,
        rule_text.alias("rule"),
        prefix.alias("prefix"),
    )
    valid_rules = rules.filter(col("verdict").isin("allow", "block")).select(
        domain.alias("domain"), rule.alias("rule")
    )
    domain_rules, stats = materialise_with_aggregates(
        valid_rules, labels=F.max(size(split("domain", r"\.")))
    )
    host_suffixes = (
        substring_index("host", ".", -depth)
        for depth in range(1, (stats["labels"] or 1) + 1)
    )
    domains = array_distinct(array(*host_suffixes))
    hosts = urls.groupBy("host").count().withColumn("domain", explode(domains))
    matches_by_host = hosts.join(domain_rules, "domain").groupBy("host", "count")
    host_rules = materialise(matches_by_host.agg(collect_set("rule").alias("rules")))
    best_match = array_max(
        F.filter("rules", lambda candidate: startswith("path", candidate["prefix"]))
    )
    joined = broadcast_or_salted_join(
        urls,
        host_rules,
        ["host"],
        struct("page_id", "path"),
        "left",
        host_rules.drop("rules"),
    )
    return joined.withColumn("best", best_match).select(
        *urls.columns, "best.rule", "best.blocks"
    )


def _find_branch_points(branches: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Find the first ``step`` below each template where its paths diverge or have too few pages (``thin``), else null."""
    step_counts = branches.groupBy(*_PARENT_KEYS, "step").agg(
        count("*").alias("branches"), *_sum_aggregates("parent_")
    )
    is_sparse = (col("parent_pages") < tree.min_pages).alias("thin")
    candidate = when(
        is_sparse | (col("branches") > 1),
        struct("step", is_sparse, "parent_labelled", "parent_bad"),
    )
    branch_points = step_counts.groupBy(*_PARENT_KEYS).agg(
        F.max("parent_pages").alias("load"), F.min(candidate).alias("stop")
    )
    return branch_points.select(*_PARENT_KEYS, "load", "stop.*")


def _select_named_branches(
    branches: DataFrame, branch_points: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return the ``name`` of each ``segment`` at a branch point, omitting segments that become the wildcard."""
    frequent = branches.filter(col("pages") >= tree.min_pages).join(
        branch_points, [*_PARENT_KEYS, "step"]
    )
    base_rate = try_divide("parent_bad", "parent_labelled")
    labelled = col("labelled")
    matches_parent = F.abs(col("bad") - labelled * base_rate) <= tree.z_score * sqrt(
        labelled * base_rate * (1 - base_rate)
    )
    is_comparable = (labelled >= max(tree.min_labelled, 1)) & (
        labelled < col("parent_labelled")
    )
    rate_bucket = least(
        floor(try_divide("bad", labelled) * tree.bands), lit(tree.bands - 1)
    )
    outliers = frequent.filter(is_comparable & ~matches_parent).select(
        *_PARENT_KEYS, "segment", "pages", rate_bucket.alias("band")
    )
    first, last = F.min("segment"), F.max("segment")
    name = when(first == last, first).otherwise(format_string("{%s..%s}", first, last))
    merged = outliers.join(
        outliers.groupBy(*_PARENT_KEYS, "band").agg(name.alias("name")),
        [*_PARENT_KEYS, "band"],
    ).drop("band")
    return merged.union(
        frequent.filter(~is_comparable).select(
            *_PARENT_KEYS, "segment", "pages", "segment"
        )
    )


def _extend_templates(paths: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Move each path's segments from ``rest`` to ``template``, through the next branch point or to the end of the path."""
    exploded = paths.select(
        *_PARENT_KEYS, *_COUNT_COLUMNS, posexplode("rest").alias("step", "segment")
    )
    branches = materialise(
        exploded.groupBy(*_PARENT_KEYS, "step", "segment").agg(*_sum_aggregates())
    )
    branch_points = materialise(_find_branch_points(branches, tree))
    branch_names = materialise(_select_named_branches(branches, branch_points, tree))
    join_keys = [*_PARENT_KEYS, "segment"]
    joined = broadcast_or_salted_join(
        paths,
        branch_points,
        _PARENT_KEYS,
        "rest",
        "left",
        branch_points.select(*_PARENT_KEYS, "load"),
    )
    joined = joined.withColumn("segment", get("rest", "step"))
    with_names = broadcast_or_salted_join(
        joined,
        branch_names.drop("pages"),
        join_keys,
        "rest",
        "left",
        branch_names.drop("name"),
    )

    prefix_length = least("step", size("rest"))
    num_remaining = size("rest") - prefix_length
    should_split = ~col("thin") & (num_remaining > 0)
    suffix = when(should_split, array(coalesce("name", lit("*")))).otherwise(
        array_repeat(lit("*"), num_remaining)
    )
    template = concat_ws("/", "template", F.slice("rest", 1, prefix_length), suffix)
    remaining_segments = F.slice(
        "rest", prefix_length + 2, when(should_split, num_remaining).otherwise(0)
    )
    return with_names.withColumns(
        {"template": template, "rest": remaining_segments}
    ).select(*paths.columns)


def _build_templates(examples: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the page count (``pages``), ``template`` and template ``purity`` for each host and masked path."""
    counts = [
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    ]
    path_counts = examples.groupBy("host", "segments").agg(*counts)
    paths = materialise(
        path_counts.withColumns({"template": lit(""), "rest": col("segments")})
    )
    completed = []
    while True:
        is_unfinished = size("rest") > 0
        extended, stats = materialise_with_aggregates(
            _extend_templates(paths, tree), unfinished=count_if(is_unfinished)
        )
        completed.append(extended.filter(~is_unfinished))
        paths = extended.filter(is_unfinished)
        if not stats["unfinished"]:
            break
    paths = reduce(DataFrame.union, completed)
    purity = (F.sum("bad") + tree.prior * tree.prior_pages) / (
        F.sum("labelled") + tree.prior_pages
    )
    purities = materialise(
        paths.groupBy(*_PARENT_KEYS).agg(
            purity.alias("purity"), count("*").alias("paths")
        )
    )
    return materialise(
        broadcast_or_salted_join(
            paths, purities, _PARENT_KEYS, "segments", demand=purities.drop("purity")
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    labels: DataFrame | None = None,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row of ``pages``.

    A rule (see ``build_rule_table``) matches by path prefix on its host and all subdomains. The longest match wins,
    and block rules win ties. Pages with no matching rule are classified by their template. The tree is trained on
    ``labels`` (``page_id``, boolean ``bad``; any true label marks the page as bad), falling back to the rule verdict
    for unlabelled pages.

    The host follows the first ``://`` and has A-Z lowercased; the path ends at ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. URLs may be of any length. Duplicate rows are all counted and get the same verdict,
    and null and duplicate ids pass through. Other columns are ignored, and empty input gives an empty result.
    """
    with temporary_stages(pages.sparkSession, free_shuffles=True) as keep_result:
        with_rules = materialise(_with_matching_rule(_parse_urls(pages), rules))
        examples = with_rules.withColumn("bad", col("blocks"))
        if labels is not None:
            page_labels = labels.groupBy("page_id").agg(
                bool_or(col("bad").cast("boolean")).alias("stated")
            )
            examples = with_rules.join(materialise(page_labels), "page_id", "left")
            examples = examples.withColumn("bad", coalesce("stated", "blocks"))
        is_blocked = coalesce("blocks", col("purity") >= tree.min_purity)
        verdict = when(is_blocked, "block").otherwise("allow").alias("verdict")
        templates = _build_templates(examples, tree)
        join_keys = ["host", "segments"]
        scored = broadcast_or_salted_join(
            with_rules,
            templates,
            join_keys,
            struct("page_id", "path"),
            demand=templates.select(*join_keys, "pages"),
        )
        return keep_result(
            scored.select(
                "page_id", "host", "path", "rule", verdict, "template", "purity"
            )
        )


# --- Jobs ---


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with the default rules, falling back to templates learnt from the pages those rules match."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(pages, build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS))


def write_url_verdicts(
    spark: SparkSession,
    data_dir: str,
    path: str,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> None:
    """Write each page's verdict to a new table, also training on the ``page_labels`` table if it exists."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    labels = None
    if files.exists(spark, f"{data_dir}/page_labels.parquet"):
        labels = spark.read.parquet(f"{data_dir}/page_labels.parquet")
    classify_urls(
        pages, build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS), labels, tree
    ).write.parquet(path)
