"""URL filtering with allow/block rules and a blocklist of any size.

Rules and canonicalized blocklist URLs are keyed in one table, and the keys are added to a broadcast
blocked Bloom filter. Each page probes the filter with every key that could match it. Pages with no
candidate match avoid a shuffle. The rest are checked against the table with an exact hash join,
which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    left,
    lit,
    octet_length,
    size,
    split,
    struct,
    transform,
)

from stopcast.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter, bloom_lookup_join
from stopcast.llm.frames import temp_column_name, expand_struct
from stopcast.llm.urls import canonicalize_url, extract_host, lower_ascii, extract_path
from stopcast.sources.storage import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 8 << 20

# Rule keys have a "#" after the host, so they cannot collide with a canonical URL.
_HOST_PATH_SEPARATOR = "#"
_ENTRY_OVERHEAD_BYTES = 64


def _build_rule_table(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return one row per ``key``, with a ``decision`` struct where greater values take precedence."""
    rules = rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule_entries = rules.select(
        concat(host, lit(_HOST_PATH_SEPARATOR), path).alias("key"),
        concat(host, path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
    )
    blocklist_entries = blocklist.select(canonicalize_url(col("url")).alias("key"))
    blocklist_entries = blocklist_entries.withColumn("verdict", lit(BLOCK))
    decision = struct(F.length("rule").alias("length"), "verdict", "rule")
    entries = rule_entries.unionByName(blocklist_entries, allowMissingColumns=True)
    return entries.groupBy("key", "host_labels", "path_length").agg(
        F.max(decision).alias("decision")
    )


def _build_lookup_keys(
    url: Column, host_labels: list[int], path_lengths: list[int]
) -> Column:
    """Return a URL's lookup keys: its host suffix and path prefix pairs, and its canonical form."""

    def build_rule_keys(parts: Column) -> Column:
        def build_domain_keys(n_labels: Column) -> Column:
            domain = call_function(
                "substring_index", parts["host"], lit("."), -n_labels
            )
            lengths = lit(path_lengths).cast("array<int>")
            return transform(
                F.filter(lengths, lambda length: length <= F.length(parts["path"])),
                lambda length: concat(
                    domain, lit(_HOST_PATH_SEPARATOR), left(parts["path"], length)
                ),
            )

        return flatten(
            transform(lit(host_labels).cast("array<int>"), build_domain_keys)
        )

    parsed = array(
        struct(extract_host(url).alias("host"), extract_path(url).alias("path"))
    )
    canonical = coalesce(canonicalize_url(url), lit(""))
    return array_append(transform(parsed, build_rule_keys)[0], canonical)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` for the ``url`` column.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, and ties resolve to block. If no rule matches, a URL is blocked if its canonical
    form equals that of a ``url`` in ``blocklist``, and allowed otherwise.

    A URL that is null or has no ``://`` has an empty host and path. Rules without a host or a
    verdict and blocklist entries without a host are ignored. The two size limits affect only the
    query plan, not the result: a rule table over ``max_broadcast_bytes`` uses a shuffle hash join.
    """
    url = col("url")
    decision_col = temp_column_name()
    with Scratch(pages.sparkSession) as scratch:
        entries = scratch.keep(_build_rule_table(rules, blocklist))
        n_bytes, host_labels, path_lengths = entries.agg(
            F.sum(2 * octet_length("key") + _ENTRY_OVERHEAD_BYTES),
            collect_set("host_labels"),
            collect_set("path_length"),
        ).first()
        bloom = BlockedBloomFilter.of(entries, "key", max_filter_bytes)
        url_keys = pages.select(
            url, _build_lookup_keys(url, host_labels, path_lengths).alias("keys")
        )
        prefiltered = url_keys.withColumn("keys", bloom.sift(col("keys")))
        candidates = prefiltered.select(
            url, explode_outer("keys").alias("key")
        ).dropna()

        join_hint = (
            "broadcast" if (n_bytes or 0) <= max_broadcast_bytes else "shuffle_hash"
        )
        matches = candidates.join(
            entries.select("key", "decision").hint(join_hint), "key"
        )
        decisions = materialize(
            matches.groupBy(url).agg(F.max("decision")).toDF("key", "value")
        )

    result = struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        col(decision_col)["rule"].alias("rule"),
        coalesce(col(decision_col)["verdict"], lit(ALLOW)).alias("verdict"),
    )
    return expand_struct(
        bloom_lookup_join(pages, url, decisions, decision_col), result
    ).drop(decision_col)
