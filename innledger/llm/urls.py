"""URL filtering with allow/block rules, falling back to a trained classifier if none match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from innledger.llm.linear import LinearClassifier
from innledger.operators.joins import lookup
from innledger.sources.scratch import Scratch

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column | str) -> Column:
    """Extract the host: from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return coalesce(host, lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def url_ngrams(url: Column | str, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Return character n-grams of the host and path, with field prefixes and boundary markers."""

    def build_ngrams(prefix: str, text: Column) -> Column:
        padded = concat(lit("^"), text, lit("$"))
        # The lookahead yields overlapping matches in a single pass, regardless of text length.
        matches = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}})).")) for n in sizes
        )
        return transform(concat(*matches), lambda ngram: concat(lit(prefix), ngram))

    return concat(
        build_ngrams("host ", url_host(url)), build_ngrams("path ", url_path(url))
    )


def train_url_classifier(
    labeled_df: DataFrame, penalty: float = 1.0
) -> LinearClassifier:
    """Fit a logistic regression on hashed ``url`` n-grams to predict the boolean ``blocked``.

    Unlabeled rows are dropped, and rows are not deduplicated. With a single class, every URL is
    assigned that class; with no rows, every URL is allowed.
    """
    train_df = labeled_df.where(col("blocked").isNotNull()).select(
        url_ngrams("url").alias("features"),
        col("blocked").cast("double").alias("target"),
    )
    return LinearClassifier.fit(train_df, penalty)


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    classifier: LinearClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` for each row's ``url``.

    A rule (``host``, ``path``, ``verdict`` allow or block) matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer
    host, then to block. If no rule matches, URLs scoring at least ``threshold`` are blocked.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A rule
    without a host or a valid verdict is ignored, and one without a path matches any path. All rows
    are preserved, and existing columns with the five output names are overwritten.
    """
    host_rules_df = _rules_by_host(
        pages_df.select(url_host("url").alias("host")).distinct(), rules_df
    )
    url_parts = url_host("url").alias("host"), url_path("url").alias("path")
    parsed_df = pages_df.select(struct("*").alias("page"), "url", *url_parts)
    best_rule = expr("array_max(filter(rules, rule -> startswith(path, rule.prefix)))")
    joined_df = lookup(parsed_df, host_rules_df, "host", "url").withColumn(
        "best", best_rule
    )
    predicted_verdict = when(col("score") >= threshold, "block").otherwise("allow")
    page = (
        col("page")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("best.name"))
        .withField("block_score", col("score"))
        .withField("verdict", coalesce("best.verdict", predicted_verdict))
    )
    scored_df = classifier.score(joined_df, url_ngrams("url"), "score")
    return scored_df.select(page.alias("page")).select("page.*")


def _rules_by_host(hosts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Collect ``rules`` per ``host`` and its parent domains, as structs that sort by priority."""
    valid_rules_df = rules_df.where(
        "host != '' AND verdict IN ('allow', 'block')"
    ).select(
        translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = valid_rules_df.selectExpr(
        "nvl(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    label_counts = f"sequence(1, least(size(split(host, '[.]')), {max_labels}))"
    domains_df = hosts_df.withColumn(
        "labels", expr(f"explode({label_counts})")
    ).selectExpr("host", "substring_index(host, '.', -labels) AS domain")
    rule_fields = (
        "length(domain || prefix) AS size, length(domain) AS depth, verdict, prefix"
    )
    domain_rules_df = valid_rules_df.groupBy("domain").agg(
        expr(f"collect_set(struct({rule_fields}, domain || prefix AS name)) AS rules")
    )
    scratch = Scratch(hosts_df.sparkSession, "url-rules")
    matched_df = lookup(
        scratch.save(domains_df),
        scratch.save(domain_rules_df),
        "domain",
        "host",
        "inner",
    )
    return scratch.save(
        matched_df.groupBy("host").agg(expr("flatten(collect_list(rules)) AS rules"))
    )
