"""Allow or block web addresses: by listed rules first, then by rules mined from labelled addresses.

A listed rule names a host and the start of a path. It fits that host and all hosts under
it; the longest fitting rule decides.

For the other addresses, FP-growth finds combinations of address tokens that mostly carry one
label. Combinations that are too rare or too mixed are pruned. The rest form an inverted
index: each rule is listed under its rarest token, so an address meets only rules of which it
has that token, and those whose other tokens it lacks are then left out. Of the rules that
fit, the one with the highest confidence decides, then the one with more support. Addresses
are first reduced to their distinct token sets, so a host with a third of all pages is
matched a few times only.

Tokens come from fixed places of an address (host endings, first label, first two folders,
file ending, first query name), so even an endless address has few combinations.

Defined cases: an address that is null or has no ``://`` has neither host, path nor tokens. An address
that no rule fits is allowed. Without any labelled address, no rules are mined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import small_side, stored
from tiffin.llm.text import ascii_lower

ALLOW, BLOCK = "allow", "block"
#: Share of the labelled addresses that a mined rule must cover, and share of those that must carry its verdict.
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.9
_LABEL = "verdict="


@dataclass(frozen=True)
class ListedRule:
    """``verdict`` for ``host`` and all hosts under it, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is no ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[ListedRule]) -> Column:
    """The longest rule that fits, as a struct with its text ``rule`` and ``verdict``; null if none fits."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(len(r.host)).alias("host_length"),
                               F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in rules]
    return F.array_max(F.array(*fitting))


def address_tokens(url: Column) -> Column:
    """The distinct tokens of an address in order, each with the name of its place; eight at most."""
    labels = F.split(host_of(url), r"\.")
    folders = F.filter(F.split(path_of(url), "/"), lambda s: s != "")
    last = F.try_element_at(folders, F.lit(-1))
    query = F.regexp_extract(url, r"^[^?#]*\?([^=&#]+)", 1)
    parts = {
        "host": host_of(url), "top": F.try_element_at(labels, F.lit(-1)),
        "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."),
        "first": F.when(F.size(labels) > 2, labels[0]),
        "folder1": F.when(F.size(folders) > 1, F.get(folders, F.lit(0))),
        "folder2": F.when(F.size(folders) > 2, F.get(folders, F.lit(1))),
        "ending": F.regexp_extract(last, r"\.([A-Za-z][A-Za-z0-9]*)$", 1), "query": query,
    }
    tokens = F.array(*[F.when(value != "", F.concat(F.lit(name + "="), value)) for name, value in parts.items()])
    return F.when(host_of(url) != "", F.array_sort(F.array_compact(tokens))).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(token, tokens, verdict, confidence, support) mined from addresses with verdicts (url, verdict).

    ``token`` is the rarest of the rule's tokens, under which the index lists it.
    """
    known = labelled.filter("url IS NOT NULL AND verdict IS NOT NULL")
    items = known.select(F.array_append(address_tokens(F.col("url")), F.concat(F.lit(_LABEL), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = (model.associationRules.filter(F.col("consequent")[0].startswith(_LABEL))
             .select(F.array_sort("antecedent").alias("tokens"),
                     F.substring(F.col("consequent")[0], len(_LABEL) + 1, 1 << 20).alias("verdict"), "confidence", "support"))
    counts = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (rules.withColumn("token", F.explode("tokens")).join(counts, "token")
              .groupBy("tokens", "verdict", "confidence", "support")
              .agg(F.min(F.struct("freq", "token"))["token"].alias("token")))
    return stored(rarest.select("token", "tokens", "verdict", "confidence", "support"), "address-rules")


def mined_verdicts(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, mined) for those token sets that a rule fits; ``token_sets`` has one column ``tokens``."""
    index = small_side(rules.withColumnRenamed("tokens", "needed"))
    return (token_sets.withColumn("token", F.explode("tokens")).join(index, "token")
            .filter(F.size(F.array_except("needed", "tokens")) == 0)
            .groupBy("tokens")
            .agg(F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("mined")))


def judge_addresses(pages: DataFrame, listed: list[ListedRule], labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the listed rule that decided, or null) and ``verdict`` added.

    Rules are mined from ``labelled`` (url, verdict); by default, from the pages' own addresses on
    which a listed rule decides. Columns of ``pages`` with the names of added ones are replaced.
    """
    url = F.col("url")
    found = listed_rule(F.col("host"), F.col("path"), listed) if listed else F.lit(None).cast("struct<rule:string,verdict:string>")
    judged = (pages.withColumn("host", host_of(url)).withColumn("path", path_of(url)).withColumn("_listed", found)
              .withColumn("rule", F.col("_listed.rule")).withColumn("verdict", F.col("_listed.verdict")).drop("_listed"))
    rules = mine_rules(judged.select("url", "verdict") if labelled is None else labelled)
    open_sets = judged.filter("verdict IS NULL").select(address_tokens(url).alias("tokens")).distinct()
    mined = small_side(stored(mined_verdicts(open_sets, rules), "address-verdicts"))
    tokens = F.when(F.col("verdict").isNull(), address_tokens(url))
    return (judged.withColumn("_tokens", tokens).join(mined.withColumnRenamed("tokens", "_tokens"), "_tokens", "left")
            .withColumn("verdict", F.coalesce("verdict", "mined", F.lit(ALLOW))).drop("_tokens", "mined"))
