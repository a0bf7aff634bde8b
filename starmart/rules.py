"""Cleansing rules: ordered substring rules and exact alias lists that map dirty geography and
plant names to canonical values.

Rules are configuration, kept in a table with the columns
``rule_column, match_kind, pattern, canonical, priority``:

* ``contains`` rules: the first rule (ascending priority) whose pattern occurs in the trimmed,
  lower-cased value wins;
* ``exact`` rules: the trimmed, lower-cased value equals the pattern.

Unmatched values fall back to the title case of the trimmed value, and blanks to a per-column
default.

A few ``contains`` rules are compiled into a native ``CASE`` expression that tries them in order. Trying
many on every row would take longer with each rule, so from ``TRIED_IN_ORDER`` on the distinct values are cut
into all pieces as long as a pattern, and the pieces joined with the patterns. More than ``MAX_CONTAINS``
rules are refused. ``exact`` rules stay a table of any size that is joined on the value: Spark broadcasts
it while it is small and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import col_of, label_or_default, trim_spaces
from starmart.sources.storage import written_once

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_column", T.StringType(), False),
        T.StructField("match_kind", T.StringType(), False),
        T.StructField("pattern", T.StringType(), False),
        T.StructField("canonical", T.StringType(), False),
        T.StructField("priority", T.IntegerType(), False),
    ]
)

# Most ``contains`` rules read by the driver; more are refused rather than truncated.
MAX_CONTAINS = 20_000
# Most ``contains`` rules of a column compiled into one expression.
TRIED_IN_ORDER = 40

# Defaults for blank values of the rule-mapped columns.
BLANK_DEFAULTS = {
    "plant_name": "Unknown Plant",
    "country": "Unknown Country",
    "region": "Unknown Region",
    "continent": "Unknown Continent",
}

# Which kind of rule each rule-mapped column uses.
RULE_KINDS = {
    "plant_name": "contains",
    "continent": "contains",
    "country": "exact",
    "region": "exact",
}


@dataclass(frozen=True)
class AliasRules:
    """Ordered ``contains`` rules per column, and ``exact`` rules as a table or as rows
    ``(rule_column, pattern, canonical)``."""

    contains: dict[str, tuple[tuple[str, str], ...]] = field(default_factory=dict)
    exact: DataFrame | tuple[tuple[str, str, str], ...] = ()

    @staticmethod
    def from_rows(rows: Iterable[tuple[str, str, str, str, int]]) -> AliasRules:
        contains: dict[str, list[tuple[int, str, str]]] = {}
        exact: list[tuple[str, str, str]] = []
        for column, kind, pattern, canonical, priority in rows:
            if kind == "contains":
                contains.setdefault(column, []).append((int(priority), pattern, canonical))
            elif kind == "exact":
                exact.append((column, pattern, canonical))
            else:
                raise ValueError(f"unknown match_kind {kind!r} for column {column!r}")
        ordered = {
            c: tuple((p, v) for _, p, v in sorted(rs, key=lambda r: (r[0], r[1])))
            for c, rs in contains.items()
        }
        return AliasRules(contains=ordered, exact=tuple(exact))

    @staticmethod
    def from_df(rules: DataFrame) -> AliasRules:
        """Reads the ``contains`` rules of a rule table; the ``exact`` ones stay where they are."""
        picked = rules.select("rule_column", "match_kind", "pattern", "canonical", "priority")
        is_exact = F.col("match_kind").eqNullSafe("exact")
        head = picked.where(~is_exact).limit(MAX_CONTAINS + 1).collect()
        if len(head) > MAX_CONTAINS:
            raise ValueError(f"more than {MAX_CONTAINS} contains rules")
        ordered = AliasRules.from_rows(tuple(r) for r in head)
        return AliasRules(ordered.contains, picked.where(is_exact).select("rule_column", "pattern", "canonical"))

    def contains_rules(self, column: str) -> tuple[tuple[str, str], ...]:
        return self.contains.get(column, ())

    def exact_rules(self, spark: SparkSession, *columns: str) -> DataFrame:
        """``rule_column``, ``pattern`` and ``canonical`` of the exact rules for ``columns``, one row a pattern."""
        table = self.exact
        if not isinstance(table, DataFrame):
            table = spark.createDataFrame(list(table), "rule_column string, pattern string, canonical string")
        return table.where(F.col("rule_column").isin(*columns)).groupBy("rule_column", "pattern").agg(F.min("canonical").alias("canonical"))

    def variants(self, spark: SparkSession, column: str) -> DataFrame:
        """``canonical`` values of exact rules with the sorted array of their ``variants``."""
        return self.exact_rules(spark, column).groupBy("canonical").agg(F.sort_array(F.collect_list("pattern")).alias("variants"))


def match_key(c: str | Column) -> Column:
    """The value rules are matched on: trimmed of spaces and lower-cased."""
    return F.lower(trim_spaces(col_of(c)))


def contains_match(key: str | Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Canonical value of the first rule whose pattern occurs in the match key ``key``, else null."""
    v = col_of(key)
    out: Column | None = None
    for pattern, canonical in rules:
        cond = F.instr(v, pattern) > 0 if pattern else F.lit(True)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return F.lit(None).cast(T.StringType()) if out is None else out


def contains_table(values: DataFrame, rules: tuple[tuple[str, str], ...]) -> DataFrame:
    """``contains_match`` for many rules: those of the distinct ``_key`` values in ``values`` that hold a pattern, with
    the ``canonical`` value of the first such rule. The work on a value depends on its length and on the
    lengths of patterns, not on the number of rules."""
    spark = values.sparkSession
    ranked = spark.createDataFrame([(p, k, v) for k, (p, v) in enumerate(rules)], "piece string, rank int, canonical string")
    first = ranked.groupBy("piece").agg(F.min(F.struct("rank", "canonical")).alias("rule"))
    lengths = F.array(*[F.lit(n) for n in sorted({len(p) for p, _ in rules})])
    starts = F.sequence(F.lit(1), F.char_length("_key") - F.col("n") + 1)
    fitting = values.distinct().select("_key", F.explode(lengths).alias("n")).where(F.char_length("_key") >= F.col("n"))
    pieces = fitting.select("_key", "n", F.explode(starts).alias("at")).select("_key", F.substring("_key", F.col("at"), F.col("n")).alias("piece"))
    return pieces.join(F.broadcast(first), "piece").groupBy("_key").agg(F.min("rule").alias("rule")).select("_key", "rule.canonical")


def match_rules(df: DataFrame, cols: Iterable[str], rules: AliasRules) -> DataFrame:
    """Adds ``<column>_match`` for each of ``cols``: the canonical value of the matching rule, else null."""
    for c in cols:
        ordered = rules.contains_rules(c)
        if RULE_KINDS[c] == "contains" and len(ordered) > TRIED_IN_ORDER:
            # An empty pattern occurs in every value, also in a missing one, so no rule after it is reached.
            end = next((k for k, (pattern, _) in enumerate(ordered) if not pattern), len(ordered))
            otherwise = F.lit(ordered[end][1] if end < len(ordered) else None).cast(T.StringType())
            table = contains_table(df.select(match_key(c).alias("_key")), ordered[:end])
            # Stored, so that its size is known and a small table is broadcast instead of shuffling all rows.
            table = written_once(table, f"{c}-matches").withColumnRenamed("canonical", f"{c}_match")
            df = df.withColumn("_key", match_key(c)).join(table, "_key", "left").drop("_key")
            df = df.withColumn(f"{c}_match", F.coalesce(f"{c}_match", otherwise))
        elif RULE_KINDS[c] == "contains":
            # The key is a column of its own, so that it is formed once and not for every rule.
            df = df.withColumn("_key", match_key(c)).withColumn(f"{c}_match", contains_match("_key", ordered)).drop("_key")
        else:
            table = rules.exact_rules(df.sparkSession, c).select(F.col("pattern").alias("_key"), F.col("canonical").alias(f"{c}_match"))
            df = df.withColumn("_key", match_key(c)).join(table, "_key", "left").drop("_key")
    return df


def canonicalize(df: DataFrame, cols: Iterable[str], rules: AliasRules) -> DataFrame:
    """Replaces each of ``cols`` by its rule match, else the title case of the trimmed value, else the
    column's default for blanks."""
    cols = tuple(cols)
    matched = match_rules(df, cols, rules)
    value = {c: F.coalesce(f"{c}_match", label_or_default(c, BLANK_DEFAULTS[c])) for c in cols}
    return matched.select(*[value[c].alias(c) if c in value else F.col(c) for c in df.columns])


# Accented lower-case Latin letters folded to their base letter when suggesting new aliases,
# as (base letter, accented forms).
ACCENT_FOLDS = (
    ("a", "àáâãäåāăą"),
    ("c", "çćĉċč"),
    ("d", "ďđ"),
    ("e", "èéêëēĕėęě"),
    ("g", "ĝğġģ"),
    ("h", "ĥħ"),
    ("i", "ìíîïĩīĭįı"),
    ("j", "ĵ"),
    ("k", "ķ"),
    ("l", "ĺļľŀł"),
    ("n", "ñńņňŉ"),
    ("o", "òóôõöøōŏő"),
    ("r", "ŕŗř"),
    ("s", "śŝşš"),
    ("t", "ţťŧ"),
    ("u", "ùúûüũūŭůűų"),
    ("w", "ŵ"),
    ("y", "ýÿŷ"),
    ("z", "źżž"),
)
FOLD_FROM = "".join(forms for _, forms in ACCENT_FOLDS)
FOLD_TO = "".join(base * len(forms) for base, forms in ACCENT_FOLDS)
# Separators ignored when folding: space, dot and hyphen; combining marks are dropped too.
FOLD_DROP = r"[\p{M} .\-]"


def fold_key(c: str | Column) -> Column:
    """Loose matching key: lower-cased, accents folded, combining marks and separators dropped."""
    return F.regexp_replace(F.translate(F.lower(trim_spaces(col_of(c))), FOLD_FROM, FOLD_TO), FOLD_DROP, "")
