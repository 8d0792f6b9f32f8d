"""Label sets for time series and alerts.

A label set is an ``array<struct<name, value>>`` sorted by name, with empty labels removed. Unlike a
map, it is comparable, so it can be used directly as a grouping, join or window key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.functions.text import render_template

LABELS_TYPE = "array<struct<name:string,value:string>>"

_LABEL_PLACEHOLDER = r"\{\{ *\$labels\.([A-Za-z0-9_]+) *\}\}"


def build_label_set(pairs: Column) -> Column:
    """Build a label set from name-value structs, dropping those with a null or empty name or value."""
    return F.sort_array(
        F.filter(
            pairs.cast(LABELS_TYPE),
            lambda pair: (pair["name"] != "") & (pair["value"] != ""),
        )
    )


def labels_from_columns(**values: Column) -> Column:
    """Build a label set from columns, using the keyword argument names as label names."""
    pairs = (
        F.struct(F.lit(name).alias("name"), value.alias("value"))
        for name, value in values.items()
    )
    return build_label_set(F.array(*pairs))


def labels_from_json(text: Column) -> Column:
    """Parse a JSON object of names and values into a label set.

    Most series have at most one label. A fast path for these skips the JSON parser, which costs four times as much.
    """
    has_single_label = text.rlike(r'\A\{"[^"\\]++": ?"[^"\\]++"\}\z')
    name, value = (
        F.substring_index(F.substring_index(text, '"', quote_count), '"', -1)
        for quote_count in (2, 4)
    )
    return (
        F.when(text == "{}", F.array())
        .when(
            has_single_label,
            F.array(F.struct(name.alias("name"), value.alias("value"))),
        )
        .otherwise(
            build_label_set(F.map_entries(F.from_json(text, "map<string,string>")))
        )
    )


def get_label_value(labels: Column, name: Column | str) -> Column:
    """Return a label's value, or an empty string if the label is missing."""
    return F.coalesce(
        F.get(F.filter(labels, lambda pair: pair["name"] == name), 0)["value"],
        F.lit(""),
    )


def drop_labels(labels: Column, names: Sequence[str]) -> Column:
    """Remove the named labels from a label set."""
    return F.filter(labels, lambda pair: ~pair["name"].isin(list(names)))


def format_labels(labels: Column) -> Column:
    """A label set for display, as in ``request=Fetch,version=9``."""
    return F.array_join(
        F.transform(
            labels, lambda pair: F.concat(pair["name"], F.lit("="), pair["value"])
        ),
        ",",
    )


def render_label_template(template: Column, labels: Column) -> Column:
    """Substitute ``{{ $labels.NAME }}`` placeholders in a template. A null template yields an empty string."""
    return render_template(
        F.coalesce(template, F.lit("")),
        _LABEL_PLACEHOLDER,
        lambda name: get_label_value(labels, name),
    )
