"""Content categories of viewing apps and label comparisons.

The viewing log names the app a box was using; the summary groups apps into five content
categories. Matching is exact: case and spaces count, so ``kplus`` or `` VOD`` are unmapped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content categories and the app names in each, in the order used to break ties between
# categories with equal watch time (earlier wins).
APP_CATEGORIES: list[tuple[str, list[str]]] = [
    ("GameShow", ["RELAX"]),
    ("Kenh Thieu Nhi", ["CHILD"]),
    ("Phim Bo", ["VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"]),
    ("The Thao", ["SPORT"]),
    ("Truyen Hinh", ["KPLUS", "DHSD", "KPlus", "CHANNEL"]),
]

CATEGORY_NAMES: list[str] = [name for name, _ in APP_CATEGORIES]

# snake_case output column for each category, in the same order
CATEGORY_COLUMNS: list[str] = ["game_show", "kenh_thieu_nhi", "phim_bo", "the_thao", "truyen_hinh"]


def app_category(app: Column, mapping: Sequence[tuple[str, Sequence[str]]] = APP_CATEGORIES,
                 otherwise: str | None = None) -> Column:
    """Category of an app name by exact match; ``otherwise`` (default NULL) when unmapped."""
    expr = None
    for category, apps in mapping:
        cond = app.isin(list(apps))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(otherwise))


def is_mapped_app(app: Column, mapping: Sequence[tuple[str, Sequence[str]]] = APP_CATEGORIES) -> Column:
    names = [a for _, apps in mapping for a in apps]
    return F.coalesce(app.isin(names), F.lit(False))


def argmax_label(values: Sequence[Column], labels: Sequence[str]) -> Column:
    """Label of the largest value in a row; ties go to the earlier column; all NULL gives NULL."""
    top = F.greatest(*values)
    expr = None
    for value, label in zip(values, labels):
        cond = value == top
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(top.isNotNull(), expr)


def change_flag(before: Column, after: Column) -> Column:
    """'Unchanged' when equal, 'Changed' when different, NULL if either side is NULL."""
    return F.when(before == after, F.lit("Unchanged")).when(before != after, F.lit("Changed"))


def transition_label(before: Column, after: Column) -> Column:
    """'Unchanged' when equal, otherwise '<before>-<after>'; NULL if either is NULL."""
    return F.when(before == after, F.lit("Unchanged")).otherwise(F.concat(before, F.lit("-"), after))
