"""Training-plan labels parsed out of activity titles.

Planned sessions are titled ``S<week>/<weeks> - <session>/<sessions> - <plan> - <type>``.
The title is split on the exact separator space, hyphen-minus, space; nothing
is trimmed. A missing segment is stored as the text ``'None'`` and an empty one
stays empty, so the stored labels record exactly what the title held. The
*read view* used by the dashboard and the analyses treats both as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " - "
MISSING = "None"
LABELS = ("week_label", "session_label", "plan_name", "session_type")

WEEK_PATTERN = r"S(\d+)/(\d+)"
SESSION_PATTERN = r"(\d+)/(\d+)"


def title_labels(name: Column) -> list[Column]:
    """The four title segments, with ``'None'`` for a missing one (and for a null title)."""
    parts = F.split(name, SEPARATOR, -1)
    return [F.coalesce(F.get(parts, i), F.lit(MISSING)).alias(label) for i, label in enumerate(LABELS)]


def read_view(label: Column) -> Column:
    """A stored label as the analyses see it: ``'None'`` and ``''`` become null."""
    return F.when(~label.isin(MISSING, ""), label)


def is_labelled(label: Column) -> Column:
    """True when a stored label holds real text (neither ``'None'`` nor empty)."""
    return label.isNotNull() & ~label.isin(MISSING, "")


def _number(label: Column, pattern: str, group: int) -> Column:
    digits = F.regexp_extract(label, pattern, group)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def week_numbers(week_label: Column) -> list[Column]:
    """``week_no`` and ``plan_weeks`` from the first ``S<d>/<d>`` in the label; 0 when absent."""
    return [_number(week_label, WEEK_PATTERN, 1).alias("week_no"), _number(week_label, WEEK_PATTERN, 2).alias("plan_weeks")]


def session_numbers(session_label: Column) -> list[Column]:
    """``session_no`` and ``sessions_per_week`` from the first ``<d>/<d>``; 0 when absent."""
    return [
        _number(session_label, SESSION_PATTERN, 1).alias("session_no"),
        _number(session_label, SESSION_PATTERN, 2).alias("sessions_per_week"),
    ]
