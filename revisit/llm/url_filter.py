"""Match URLs against any number of allow/block rules using only built-in Spark functions.

Each rule is indexed by its rarest literal token, the one that occurs in the fewest URLs. URLs are
joined to this inverted index on their tokens, so regexes are evaluated only for candidate rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.llm.staging import materialized
from revisit.operators.lookup import Lookup
from revisit.sources import scratch

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = {"verdict": "string", "host": "string", "path": "string"}

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# A rule token is guaranteed to be a whole token of a matching URL unless it is next to a wildcard.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL's tokens as the fallback index key for rules with no whole token.
_MATCH_ALL_TOKEN = ""
_RULES_PER_BATCH = 256


@materialized
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Classify ``pages`` (page_id, url) using ``rules`` (verdict, host, path).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path; ``*``
    matches any characters within that component. The longest matching rule takes precedence. Ties
    go to ``block``, then to the lexicographically last rule. Returns ``page_id``, ``host``
    (ASCII-lowercased, including any user and port), ``path`` (without query and fragment), ``rule``
    and ``verdict``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate pages and pages with
    a null id are preserved. Rules with a null field or an unknown verdict are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls_df = scratch.stage(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
            F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        )
    )
    tokens_df = urls_df.select("row", F.concat("host", "path").alias("address"))
    tokens_df = tokens_df.withColumn(
        "token", F.explode(_extract_tokens(F.col("address"), _TOKEN_PATTERN))
    )

    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    matches_df = _find_candidate_rules(
        tokens_df, build_rule_index(rules, tokens_df)
    ).filter(F.rlike("address", "pattern"))
    best_matches = Lookup.of(
        matches_df.groupBy("row").agg(F.max(precedence).alias("winner")), ["row"]
    )
    return best_matches.attach(urls_df, "left", skewed=False).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its regex and its least frequent ``token`` in ``url_tokens``."""
    host = _ascii_lower(F.col("host"))
    path = F.col("path")
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    tokens = _extract_tokens(
        F.concat(host, F.lit("/"), path, F.lit("*")), _WHOLE_TOKEN_PATTERN
    )
    valid_df = rules.dropna(subset=["host", "path"]).filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule_tokens_df = valid_df.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        F.explode(tokens).alias("token"),
    )
    token_lookup = Lookup.of(rule_tokens_df.select("token").distinct(), ["token"])
    frequencies_df = (
        token_lookup.attach(url_tokens.select("token")).groupBy("token").count()
    )
    with_counts_df = Lookup.of(frequencies_df, ["token"]).attach(rule_tokens_df, "left")
    rarest = F.min_by(
        "token", F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    )
    return with_counts_df.groupBy("rule", "verdict", "pattern").agg(
        rarest.alias("token")
    )


def _find_candidate_rules(url_tokens: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join URLs to the rule index by token. Rules under a skewed token are split into batches."""
    rule_index = scratch.stage(rule_index)
    n_batches = F.ceil(F.count("*") / _RULES_PER_BATCH).alias("n_sheets")
    batch_counts = Lookup.of(rule_index.groupBy("token").agg(n_batches), ["token"])
    rule_batches_df = (
        batch_counts.attach(rule_index)
        .groupBy(
            "token", F.pmod(F.xxhash64("pattern"), F.col("n_sheets")).alias("sheet")
        )
        .agg(F.collect_list(F.struct("rule", "verdict", "pattern")).alias("rules"))
    )
    batch_id = F.explode(F.sequence(F.lit(0), F.col("n_sheets") - 1))
    probe_df = batch_counts.attach(url_tokens).withColumn("sheet", batch_id)
    candidates_df = Lookup.of(rule_batches_df, ["token", "sheet"]).attach(probe_df)
    return candidates_df.select("row", "address", F.inline("rules"))


def _extract_tokens(text: Column, pattern: str) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.array_append(F.array_distinct(tokens), _MATCH_ALL_TOKEN)


def _wildcard_to_regex(component: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(component, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
