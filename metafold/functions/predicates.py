"""Session predicates.

A predicate applies to a whole session, not to one record: ``eq("action",
"POST")`` holds for a session when any of its ``action`` values equals
``POST``.  Terms combine with ``&`` and ``|`` (Python operator precedence:
``&`` binds tighter than ``|``), and a condition knows which keys it reads, so
that callers can drop every other record before the shuffle.  All terms are
positive, which makes that pre-filter safe.

Evaluation is one aggregation: each term becomes ``bool_or`` of a per-record
test, grouped by ``session_id``, and the combined expression filters the groups.
``bool_or`` merges partially on the map side, so a session holding a large share
of all rows still travels as one small row per input partition.
"""

from __future__ import annotations

import datetime as _dt
import re as _re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from metafold.functions.values import integer_decimal, integer_value


class Condition:
    """A boolean tree of session terms."""

    def __and__(self, other: "Condition") -> "Condition":
        return _Junction("and", (self, other))

    def __or__(self, other: "Condition") -> "Condition":
        return _Junction("or", (self, other))

    def terms(self) -> list["Term"]:
        raise NotImplementedError

    def keys(self) -> set[str]:
        return {t.key for t in self.terms()}

    def combine(self, flags: dict["Term", Column]) -> Column:
        raise NotImplementedError

    def ignoring_case(self) -> "Condition":
        """The same condition with text values compared after lower-casing."""
        raise NotImplementedError


@dataclass(frozen=True)
class Term(Condition):
    """One test on the values of one key; ``kind`` names the test."""

    key: str
    kind: str
    arg: object = None
    lo: object = None
    hi: object = None
    ignore_case: bool = False

    def terms(self) -> list["Term"]:
        return [self]

    def combine(self, flags: dict["Term", Column]) -> Column:
        return flags[self]

    def ignoring_case(self) -> "Term":
        if self.kind == "eq":
            return Term(self.key, self.kind, self.arg, ignore_case=True)
        return self

    def record_test(self, value: Column) -> Column:
        """Test of one record's value; the key is checked by the caller."""
        if self.kind == "exists":
            return value.isNotNull()
        if self.kind == "eq":
            if self.ignore_case:
                return F.lower(value) == F.lower(F.lit(self.arg))
            return value == F.lit(self.arg)
        if self.kind == "eq_int":
            return integer_value(value) == F.lit(self.arg)
        if self.kind == "int_range":
            num = integer_decimal(value)
            test = num.isNotNull()
            if self.lo is not None:
                test = test & (num >= F.lit(self.lo))
            if self.hi is not None:
                test = test & (num <= F.lit(self.hi))
            return test
        raise ValueError(f"unknown term kind {self.kind!r}")

    def session_flag(self) -> Column:
        hit = (F.col("key") == F.lit(self.key)) & self.record_test(F.col("value"))
        return F.bool_or(F.coalesce(hit, F.lit(False)))


@dataclass(frozen=True)
class _Junction(Condition):
    op: str
    parts: tuple[Condition, ...] = field(default_factory=tuple)

    def terms(self) -> list[Term]:
        seen: list[Term] = []
        for p in self.parts:
            for t in p.terms():
                if t not in seen:
                    seen.append(t)
        return seen

    def combine(self, flags: dict[Term, Column]) -> Column:
        cols = [p.combine(flags) for p in self.parts]
        out = cols[0]
        for c in cols[1:]:
            out = (out & c) if self.op == "and" else (out | c)
        return out

    def ignoring_case(self) -> "_Junction":
        return _Junction(self.op, tuple(p.ignoring_case() for p in self.parts))


def eq(key: str, text: str, ignore_case: bool = False) -> Term:
    """``key="text"``: some value of the key equals the text exactly."""
    return Term(key, "eq", text, ignore_case=ignore_case)


def eq_int(key: str, number: int) -> Term:
    """``key=n``: some value of the key is integer text equal to n."""
    return Term(key, "eq_int", int(number))


def exists(key: str) -> Term:
    """``key exists``: the session has a non-NULL value for the key."""
    return Term(key, "exists")


def int_between(key: str, lo: int | None = None, hi: int | None = None) -> Term:
    """Some value of the key is integer text within ``[lo, hi]``; a bound may be open."""
    if lo is None and hi is None:
        raise ValueError("int_between needs at least one bound")
    return Term(key, "int_range", lo=lo, hi=hi)


def time_between(lo: int | None = None, hi: int | None = None, key: str = "time") -> Term:
    """``time="from"-"to"`` in epoch seconds, both bounds included; ``None`` is open."""
    return int_between(key, lo, hi)


# Month abbreviations of time literals such as 2026-mar-10 00:00:00, in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def literal_seconds(text: str) -> int:
    """Epoch seconds of a ``yyyy-mmm-dd hh:mm:ss`` literal read as UTC (month in any case)."""
    m = _re.fullmatch(r"\s*(\d{4})-([A-Za-z]{3})-(\d{1,2})\s+(\d{1,2}):(\d{2}):(\d{2})\s*", text)
    if not m or m.group(2).lower() not in MONTHS:
        raise ValueError(f"not a time literal: {text!r}")
    y, mon, d, h, mi, sec = m.groups()
    when = _dt.datetime(int(y), MONTHS.index(mon.lower()) + 1, int(d), int(h), int(mi), int(sec))
    return int((when - _dt.datetime(1970, 1, 1)).total_seconds())


def time_range(start: str, end: str | None = None, key: str = "time") -> Term:
    """``time="start"-"end"`` with literal bounds such as ``2026-mar-10 00:00:00``; ``None`` leaves the end open."""
    return time_between(literal_seconds(start), literal_seconds(end) if end is not None else None, key)


def all_of(*conds: Condition) -> Condition:
    if not conds:
        raise ValueError("empty condition")
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def any_of(*conds: Condition) -> Condition:
    if not conds:
        raise ValueError("empty condition")
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def session_flags(cond: Condition) -> tuple[list[Column], Column]:
    """Aggregate columns for each term and the combined filter over their aliases."""
    terms = cond.terms()
    names = {t: f"_t{i}" for i, t in enumerate(terms)}
    aggs = [t.session_flag().alias(names[t]) for t in terms]
    combined = cond.combine({t: F.col(n) for t, n in names.items()})
    return aggs, combined


def require_condition(cond: Condition | None) -> Condition:
    if cond is None or not isinstance(cond, Condition) or not cond.terms():
        raise ValueError("a non-empty condition is required")
    return cond
