"""Data tests, row-count reports and referential checks.

A data test returns its violating rows; none means it passes.  The quality
report runs every declared test as a count, one aggregation per relation,
and never fails the build.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.joins import any_null, lookup_join
from revcycle.functions.measures import status_denied
from revcycle.schemas import COVERAGE_TEST_OPEN_END

NULL_TEXT = "<null>"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tuples of ``cols`` (NULLs equal) occurring more than once, with their counts."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def _outside_coverage():
    day = F.to_date("service_from")
    end = F.coalesce("coverage_end", F.lit(COVERAGE_TEST_OPEN_END))
    known = F.col("service_from").isNotNull() & F.col("coverage_start").isNotNull()
    return known & (F.col("in_coverage_at_service") == 1) & ((day < F.col("coverage_start")) | (day > end))


def _named_rules() -> dict:
    """What the named tests of the fact reject."""
    return {
        "check_denied_without_code": status_denied() & F.col("latest_denial_code_final").isNull(),
        "check_coverage_flag": _outside_coverage(),
        "check_remit_alignment": F.col("last_remit_dt_final").isNotNull() & F.coalesce(
            "allowed_amount_final", "paid_amount_final", "adjustment_amount_final").isNull(),
    }


def check_denied_without_code(fact: DataFrame) -> DataFrame:
    """Lines with status exactly 'Denied' but no final denial code."""
    return fact.where(_named_rules()["check_denied_without_code"]).select(
        "claim_id", "line_num", "claim_status", "latest_denial_code_claim", "latest_denial_code_final")


def check_coverage_flag(fact: DataFrame) -> DataFrame:
    """Lines flagged in coverage whose service date is outside the coverage range."""
    return fact.where(_named_rules()["check_coverage_flag"]).select(
        "claim_id", "line_num", "service_from", "coverage_start", "coverage_end", "in_coverage_at_service")


def check_remit_alignment(fact: DataFrame) -> DataFrame:
    """Lines with a final remit date but no final allowed, paid or adjustment amount."""
    return fact.where(_named_rules()["check_remit_alignment"]).select("claim_id", "line_num", "last_remit_dt_final")


@dataclass(frozen=True)
class Test:
    relation: str
    check_name: str
    columns: tuple[str, ...] = ()


# The declared tests, per relation: not-null columns, unique columns, unique combinations.
_DECLARED = [
    ("stage_eligibility", ["source_filename", "_ingested_at"], [], []),
    ("staged_claim_headers", ["claim_id", "source_filename", "_ingested_at"], ["claim_id"], []),
    ("staged_claim_lines", ["claim_id", "line_num", "source_filename"], [], []),
    ("staged_remits", ["remit_id", "claim_id", "line_num", "source_filename"], ["remit_id"], []),
    ("eligibility_history", ["coverage_start", "coverage_end", "_ingested_at"], [], []),
    ("latest_eligibility", ["coverage_end"], [], [("member_id", "payer_id", "plan_id")]),
    ("claim_header_history", ["claim_header_sk", "claim_id"], ["claim_header_sk"], []),
    ("latest_claim_headers", ["claim_id"], ["claim_id"], []),
    ("claim_line_history", ["claim_line_sk", "claim_id", "line_num"], ["claim_line_sk"], []),
    ("latest_claim_lines", ["claim_id", "line_num"], [], []),
    ("remit_history", ["remit_sk", "claim_id", "line_num"], ["remit_sk"], []),
    ("latest_remits", ["claim_id", "line_num"], [], []),
    ("remit_line_totals", ["claim_id", "line_num"], [], []),
    ("claim_line_fact", ["claim_id", "line_num", "member_id"], [], [("claim_id", "line_num")]),
]
NAMED_TESTS = ("check_denied_without_code", "check_coverage_flag", "check_remit_alignment")


def declared_tests() -> list[Test]:
    """All 45 declared tests in report order."""
    tests: list[Test] = []
    for rel, nn, uq, uc in _DECLARED:
        tests += [Test(rel, "not_null", (c,)) for c in nn]
        tests += [Test(rel, "unique", (c,)) for c in uq]
        tests += [Test(rel, "unique_combination", tuple(c)) for c in uc]
        if rel == "claim_line_fact":
            tests += [Test(rel, name) for name in NAMED_TESTS]
    return tests


def _violations(rel: str, df: DataFrame, not_null: Sequence[str], key: Sequence[str] | None, null_keys: bool) -> DataFrame:
    """Counts of one relation's tests in one pass; rows of one key are counted together, before the shuffle where possible.

    ``null_keys`` tells whether keys with a NULL count as repeated too.
    """
    counts = [F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(not_null)]
    labels = [("not_null", c) for c in not_null]
    if rel == "claim_line_fact":
        rules = _named_rules()
        counts += [F.count_if(bad).alias(f"_bad{i}") for i, bad in enumerate(rules.values())]
        labels += [(name, "") for name in rules]
    names = [f"_null{i}" for i in range(len(not_null))] + [f"_bad{i}" for i in range(len(counts) - len(not_null))]
    if key:
        repeated = F.col("_rows") > 1
        if not null_keys:
            repeated &= ~any_null(key)
        df = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *counts)
        counts = [*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names), F.count_if(repeated).alias("_repeated")]
        labels.append(("unique_combination" if null_keys else "unique", ",".join(key)))
        names.append("_repeated")
    stack = ", ".join(f"'{check}', '{columns}', {name}" for (check, columns), name in zip(labels, names))
    return df.agg(*counts).select(F.lit(rel).alias("relation"),
                                  F.expr(f"stack({len(names)}, {stack}) as (check_name, column_names, violations)"))


def quality_report(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of every declared test: relation, check_name, column_names, violations.

    Each relation is read once for all its tests.
    """
    parts = [_violations(rel, relations[rel], nn, uc[0] if uc else uq, bool(uc)) for rel, nn, uq, uc in _DECLARED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "check_name", "column_names", F.col("violations").cast("bigint"))


def _key_text(cols: Sequence[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in cols])


def duplicate_key_values(relations: Mapping[str, DataFrame]) -> DataFrame:
    """The repeated values behind every unique and unique-combination test."""
    parts = []
    for rel, _nn, uq, uc in _DECLARED:
        df = relations[rel]
        for c in uq:
            d = check_unique(df, c)
            parts.append(d.select(F.lit(rel).alias("relation"), F.lit(c).alias("column_names"),
                                  F.col(c).cast("string").alias("key_value"), F.col("count").alias("occurrences")))
        for cols in uc:
            d = check_unique_combination(df, list(cols))
            parts.append(d.select(F.lit(rel).alias("relation"), F.lit(",".join(cols)).alias("column_names"),
                                  _key_text(cols).alias("key_value"), F.col("count").alias("occurrences")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_counts(eligibility: DataFrame, headers: DataFrame, lines: DataFrame, remits: DataFrame) -> DataFrame:
    """Row count of each raw feed table: src (elig, hdr, line, remt), row_count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(src).alias("src"), "row_count")
             for src, df in (("elig", eligibility), ("hdr", headers), ("line", lines), ("remt", remits))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def reconcile_layers(raw: Mapping[str, DataFrame], intermediate: Mapping[str, DataFrame],
                     final: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts per dataset across raw, history and latest/enriched layers."""
    def counts(layer: Mapping[str, DataFrame], name: str) -> DataFrame:
        parts = [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(ds).alias("dataset"), name)
                 for ds, df in layer.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    df = (counts(raw, "raw_count").join(counts(intermediate, "int_count"), "dataset", "left")
          .join(counts(final, "enriched_count"), "dataset", "left"))
    return df.select("dataset", "raw_count", "int_count", "enriched_count",
                     (F.col("raw_count") - F.col("int_count")).alias("raw_vs_int_diff"),
                     (F.col("int_count") - F.col("enriched_count")).alias("int_vs_enriched_diff")
                     ).orderBy("dataset")


def referential_orphans(headers: DataFrame, lines: DataFrame, remits: DataFrame, eligibility: DataFrame,
                        providers: DataFrame, payers: DataFrame) -> DataFrame:
    """Counts of broken links between feeds (a NULL key is always an orphan)."""
    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(name).alias("check_name"), "orphans")
    h = headers.select("claim_id", "member_id", "payer_id", "provider_id")
    members = eligibility.select("member_id", "payer_id").distinct()
    checks = [
        count("line_without_header", lines.select("claim_id").join(h.select("claim_id"), "claim_id", "left_anti")),
        count("header_without_line", h.select("claim_id").join(lines.select("claim_id"), "claim_id", "left_anti")),
        count("remit_without_line", remits.select("claim_id", "line_num").join(
            lines.select("claim_id", "line_num"), ["claim_id", "line_num"], "left_anti")),
        count("header_without_eligibility", h.join(members, ["member_id", "payer_id"], "left_anti")),
        count("header_unknown_provider", lookup_join(h, providers.select("provider_id"), "provider_id", "left_anti")),
        count("header_unknown_payer", lookup_join(h, payers.select("payer_id"), "payer_id", "left_anti")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
