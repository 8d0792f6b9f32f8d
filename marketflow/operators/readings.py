"""Normalize raw readings into named, labelled samples using an ordered table of renaming rules."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketflow.functions.expressions import evaluate_once
from marketflow.functions.labels import build_label_set
from marketflow.functions.text import render_template, parse_decimal

# Rules are configuration; their patterns are compiled into the query, one expression per batch of this size.
_RULES_PER_STEP = 50

_CAPTURE_REF_PATTERN = r"\$([1-9])"


def normalize_readings(
    readings: DataFrame, rules: DataFrame, targets: DataFrame
) -> DataFrame:
    """Normalize each reading with the first rule in its target's rule set that matches ``reading: value``.

    Readings without a target, a matching rule or a numeric value are dropped. This is stateless and
    supports streaming; duplicate readings produce duplicate samples.
    """
    sorted_rules = rules.orderBy("rule_no").collect()
    candidates_df = (
        readings.filter(F.col("value").isNotNull())
        .join(targets.select("instance", "job", "rule_set"), "instance")
        .withColumn("text", F.concat("reading", F.lit(": "), "value"))
        .withColumn(
            "match", F.lit(None).cast("struct<rule_no:bigint,captures:array<string>>")
        )
    )
    for batch_start in range(0, len(sorted_rules), _RULES_PER_STEP):
        match_exprs = map(
            _match_rule, sorted_rules[batch_start : batch_start + _RULES_PER_STEP]
        )
        candidates_df = candidates_df.withColumn(
            "match", evaluate_once(F.coalesce("match", *match_exprs))
        )
    matched_df = candidates_df.select(
        "instance", "ts", "reading", "job", "value", "match.*"
    ).join(rules, "rule_no")

    def substitute_captures(template: Column) -> Column:
        return render_template(
            template,
            _CAPTURE_REF_PATTERN,
            lambda index: F.try_element_at("captures", index.cast("int")),
        )

    labels = F.transform(
        "label_templates",
        lambda pair: F.struct(
            substitute_captures(pair["name"]), substitute_captures(pair["value"])
        ),
    )
    return matched_df.select(
        "instance",
        "ts",
        "reading",
        "job",
        "rule_no",
        F.regexp_replace(
            F.lower(substitute_captures(F.col("name_template"))), "[^a-z0-9]+", "_"
        ).alias("metric"),
        "metric_type",
        build_label_set(labels).alias("labels"),
        (
            F.col("factor") * F.coalesce("fixed_value", parse_decimal(F.col("value")))
        ).alias("value"),
    ).filter(F.col("value").isNotNull())


def _match_rule(rule: Row) -> Column:
    """Return the rule number and the capture groups its templates use, or null if the rule does not match."""
    templates = [
        rule.name_template,
        *(text for pair in rule.label_templates if pair for text in pair if text),
    ]
    max_group_index = max(
        (int(index) for index in re.findall(_CAPTURE_REF_PATTERN, " ".join(templates))),
        default=0,
    )
    # Pad with empty groups in case a template references a capture group that the pattern lacks.
    padded_pattern = f"(?:{rule.pattern}){'()' * max_group_index}"
    captures = F.array(
        *(
            F.regexp_extract("text", padded_pattern, index)
            for index in range(1, max_group_index + 1)
        )
    )
    is_match = (F.col("rule_set") == rule.rule_set) & F.col("text").rlike(rule.pattern)
    return F.when(
        is_match,
        F.struct(
            F.lit(rule.rule_no).cast("long").alias("rule_no"),
            captures.alias("captures"),
        ),
    )
