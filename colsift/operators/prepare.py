"""Row and column preparation: projection, segments, periods, complete rows.

Every function takes and returns a DataFrame and only adds built-in
expressions to the plan, so Catalyst can push filters to the scan and prune
columns.  Segment predicates are SQL text compiled with ``F.expr``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from colsift.functions.columns import all_finite, is_binary_label
from colsift.sources.config import Period, SegmentRule

ENTITY_COL = "loannumber"
DATE_COL = "observation_dt"
LOAD_TS_COL = "load_ts"
LABEL_COL = "closed_flag"
KEY_COLS = (ENTITY_COL, DATE_COL)


def dedupe_names(*lists: Sequence[str]) -> list[str]:
    """Concatenate name lists, keeping each name once at its first place."""
    out: list[str] = []
    for names in lists:
        for n in names:
            if n not in out:
                out.append(n)
    return out


def check_columns(df: DataFrame, names: Sequence[str], what: str = "column") -> None:
    """Raise when a name is not a column of ``df``, compared exactly."""
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise ValueError(f"unknown {what}(s), compared with exact case: {missing}")


def project_features(df: DataFrame, features: Sequence[str],
                     carried: Sequence[str]) -> DataFrame:
    """Features then carried columns, each name once at its first place."""
    names = dedupe_names(features, carried)
    check_columns(df, names)
    return df.select(*names)


def predicate(rule: SegmentRule | str) -> Column:
    """A segment predicate as a Column; NULL counts as false in filters."""
    text = rule.predicate if isinstance(rule, SegmentRule) else rule
    return F.expr(text)


def filter_segment(df: DataFrame, rule: SegmentRule | str) -> DataFrame:
    """Rows for which the segment's predicate is true (NULL is false).

    String comparison is exact: case and spaces in values count.
    """
    return df.where(predicate(rule))


def in_period(period: Period, date_col: str = DATE_COL) -> Column:
    """Inclusive date range test; both ends kept."""
    return F.col(date_col).between(F.lit(period.start), F.lit(period.end))


def any_period(periods: Mapping[str, Period], date_col: str = DATE_COL) -> Column:
    cond = F.lit(False)
    for p in periods.values():
        cond = cond | in_period(p, date_col)
    return cond


def split_periods(df: DataFrame, periods: Mapping[str, Period],
                  date_col: str = DATE_COL, period_col: str = "period") -> DataFrame:
    """One output row per input row and period that holds its date.

    Periods are independent ranges, so a row in an overlap appears once per
    period.  Done in one scan: rows outside every period are filtered first
    (pushed to the scan), then each row is expanded to its periods.
    """
    tags = F.array(*[F.when(in_period(p, date_col), F.lit(name))
                     for name, p in periods.items()])
    return (df.where(any_period(periods, date_col))
              .withColumn(period_col, F.explode(F.filter(tags, lambda t: t.isNotNull()))))


def complete_rows_condition(candidates: Sequence[str], label_col: str | None = LABEL_COL) -> Column:
    cond = all_finite(candidates)
    if label_col is not None:
        cond = cond & is_binary_label(label_col)
    return cond


def drop_incomplete(df: DataFrame, candidates: Sequence[str],
                    label_col: str | None = LABEL_COL) -> DataFrame:
    """Drop rows with a NULL, NaN or infinite candidate, or no 0/1 label.

    Applied once over all candidates so every subset is scored on the same
    rows.  Pass ``label_col=None`` to keep unlabelled rows (for scoring).
    """
    check_columns(df, list(candidates) + ([label_col] if label_col else []))
    return df.where(complete_rows_condition(candidates, label_col))


def predicate_problems(df: DataFrame, text: str) -> tuple[bool, list[str]]:
    """Whether ``text`` is a boolean SQL expression over ``df``, and its unknown names.

    Unknown names are found by Spark's own analyzer: each unresolved column
    is recorded and stood in by a NULL column until the predicate resolves.
    """
    try:
        expr = F.expr(text)
    except ParseException:
        return False, []
    unknown: list[str] = []
    probe = df.limit(0)
    while True:
        try:
            field = probe.select(expr.alias("_p")).schema["_p"]
            return isinstance(field.dataType, BooleanType), unknown
        except ParseException:
            return False, unknown
        except AnalysisException as exc:
            params = exc.getMessageParameters() or {}
            name = params.get("objectName")
            if not name or "UNRESOLVED_COLUMN" not in (exc.getCondition() or ""):
                return False, unknown
            name = name.strip("`")
            if name in unknown:
                return False, unknown
            unknown.append(name)
            probe = probe.withColumn(name, F.lit(None))


def usable(df: DataFrame, rule: SegmentRule) -> bool:
    """Whether a rule's predicate is a boolean expression over ``df``'s columns."""
    ok, unknown = predicate_problems(df, rule.predicate)
    return ok and not unknown


def tag_segments(df: DataFrame, rules: Sequence[SegmentRule],
                 segment_col: str = "segment_name",
                 index_col: str | None = None) -> DataFrame:
    """Repeat each row once per segment whose predicate it satisfies.

    Segments may overlap, so a row can appear under several names; rows
    matching none vanish.  With ``index_col`` the segment's position in
    ``rules`` is added as an int.  All predicates run in one scan.
    """
    if not rules:
        raise ValueError("no segment rules given")
    # A predicate that does not parse or names unknown columns matches nothing.
    preds = [predicate(r) if usable(df, r) else F.lit(False) for r in rules]
    entries = [F.when(p, F.struct(F.lit(r.name).alias("n"), F.lit(i).alias("i")))
               for i, (r, p) in enumerate(zip(rules, preds))]
    tagged = df.withColumn("_segs", F.filter(F.array(*entries), lambda t: t.isNotNull()))
    any_match = F.lit(False)
    for p in preds:
        any_match = any_match | F.coalesce(p, F.lit(False))
    out = (tagged.where(any_match)
                 .withColumn("_seg", F.explode("_segs"))
                 .withColumn(segment_col, F.col("_seg.n")))
    if index_col:
        out = out.withColumn(index_col, F.col("_seg.i"))
    return out.drop("_segs", "_seg")


def period_roles(periods: Mapping[str, Period], date_col: str = DATE_COL) -> Column:
    """Bit mask of the periods that hold a row's date (bit i = i-th period)."""
    mask = F.lit(0)
    for i, p in enumerate(periods.values()):
        mask = mask + F.when(in_period(p, date_col), F.lit(1 << i)).otherwise(F.lit(0))
    return mask
