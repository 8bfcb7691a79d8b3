"""URL filtering against lists of any size, using a blocked Bloom filter and an exact hash join.

Rules and blocked URLs are combined into one lookup table of canonical keys. Each page generates a
few candidate join keys: its host suffixes combined with its path prefixes, and its canonical URL.
A Bloom filter of the lookup table rules out most pages map-side. Only possible matches are
shuffled, and joining them to the lookup table removes the false positives.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.frames import HotKeys, column, text_or_empty
from tallyhouse.sources.files import staged

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|\z)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from after the first `://` up to `/`, `?` or `#`."""
    return _ascii_lower(regexp_extract(url, _HOST_PATH_QUERY_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host up to `?` or `#`."""
    return regexp_extract(url, _HOST_PATH_QUERY_PATTERN, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the URL in canonical `host/path?query` form, or null if it has no host.

    Drops the scheme, user info, default port, leading `www.`, trailing slashes, tracking parameters
    and fragment, and sorts the remaining parameters. The `?` is always present, unlike in a rule.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    params = split(regexp_extract(url, _HOST_PATH_QUERY_PATTERN, 3), "&")
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    path = rtrim(extract_path(url), lit("/"))
    query = array_join(sort_array(content_params), "&")
    return when(host != "", concat(host, path, lit("?"), query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    *,
    key: str = "page_id",
    url: str = "url",
    bits_per_key: int = 16,
) -> DataFrame:
    """Return `key`, `host`, `path`, the matched `rule` and the `verdict` for each row of `pages`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains
    when its path is a prefix of the page's. The longest matching rule wins; ties go to the longer
    host, then to `block`. If no rule matches, `rule` is null and the page is blocked only if its
    canonical URL equals that of a `url` in `blocked_urls`.

    A URL that is null or lacks `://` has an empty host and path and is allowed. A null rule path
    counts as empty. Rules without a host or verdict and blocked URLs without a host are ignored.
    Null keys, duplicate keys and duplicate rows are evaluated normally. Other columns are ignored.
    """
    rules = _filter_valid_rules(rules)
    lookup = rules.withColumn("entry", col("rule"))
    join_keys = _build_rule_join_keys(rules)
    if blocked_urls is not None:
        blocklist = blocked_urls.select(
            canonicalize_url(text_or_empty("url")).alias("entry")
        ).dropna()
        blocklist = blocklist.withColumn("verdict", lit(BLOCK))
        lookup = lookup.unionByName(blocklist, allowMissingColumns=True)
        join_keys = array_compact(array_append(join_keys, canonicalize_url(col("url"))))
    # The max struct wins. A blocked URL's struct starts with nulls, so any rule takes precedence.
    match = struct(length("rule"), length("host"), "verdict", "rule")
    lookup = staged(lookup.select("entry", match.alias("match")).distinct())
    bloom = BloomFilter.build(lookup.select("entry"), bits_per_key)

    parsed = pages.select(column(key).alias("id"), text_or_empty(url).alias("url"))
    parsed = parsed.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    probed = parsed.withColumn("keys", join_keys)
    probed = probed.withColumn("places", bloom.places_of_members(col("keys")))
    hits = transform("places", lambda index: col("keys")[index])
    row_id = monotonically_increasing_id()
    probed = staged(
        probed.select(row_id.alias("row"), "id", "host", "path", hits.alias("hits"))
    )

    candidates = probed.select(
        "row", "id", "host", "path", explode("hits").alias("entry")
    )
    skewed_keys = HotKeys(candidates.groupBy("entry").count(), "entry")
    joined = skewed_keys.join(candidates, lookup.hint("shuffle_hash"), "row", "left")
    best_matches = joined.groupBy("row", "id", "host", "path").agg(
        F.max("match").alias("match")
    )
    unmatched = probed.filter(size("hits") == 0)
    return best_matches.unionByName(unmatched, allowMissingColumns=True).select(
        col("id").alias(key),
        "host",
        "path",
        "match.rule",
        coalesce("match.verdict", lit(ALLOW)).alias("verdict"),
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that can match a URL, with host and path concatenated as `rule`."""
    host = _ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    rules = rules.select(host.alias("host"), path.alias("path"), "verdict")
    rules = rules.filter((col("host") != "") & col("path").rlike(r"^(/|\z)")).dropna()
    return rules.withColumn("rule", concat("host", "path"))


def _build_rule_join_keys(rules: DataFrame) -> Column:
    """Build join keys from the `host` suffixes and `path` prefixes whose lengths occur in `rules`.

    Only the distinct host label counts and path lengths are collected to the driver.
    """
    label_count = size(split("host", r"\."))
    host_depths, path_lengths = rules.agg(
        collect_set(label_count), collect_set(length("path"))
    ).first()

    def build_substrings(lengths: list[int], substring_fn) -> Column:
        return array_distinct(
            transform(lit(sorted(lengths)).cast("array<int>"), substring_fn)
        )

    hosts = build_substrings(
        host_depths, lambda n: call_function("substring_index", "host", lit("."), -n)
    )
    paths = build_substrings(path_lengths, lambda n: left("path", n))
    return flatten(transform(hosts, lambda h: transform(paths, lambda p: concat(h, p))))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
