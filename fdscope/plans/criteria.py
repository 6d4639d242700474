"""Dependency criteria: what one group of rows must satisfy for ``X -> A`` to hold.

A candidate ``X -> A`` holds when every group of rows with equal ``X`` values
passes the criterion's group test.  Each criterion names the evidence it reads:

* ``extremes``   -- per group minimum, maximum, non-NULL count and row count of ``A``
                    (exact and delta dependencies, custom tests of the values);
* ``frequency``  -- per group, the row count of every distinct ``A`` value
                    (soft dependencies, confidence scores, custom tests of the counts).

The tests are plain Column expressions, so they run inside Spark's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from typing import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400_000_000

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_time(dtype: T.DataType) -> bool:
    return isinstance(dtype, TIME_TYPES)


def is_date(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.DateType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def _as_decimal(value) -> Decimal:
    return value if isinstance(value, Decimal) else Decimal(str(value))


class Criterion:
    """Base class. ``kind`` is the label written to the dependency table."""

    kind: str = "custom"
    #: a candidate holds only if every group passes, so one failing group refutes it
    one_group_refutes: bool = True
    #: the evidence plan that tests this criterion
    plan: str = "extremes"

    def rhs_allowed(self, dtype: T.DataType) -> bool:
        return True

    def validate(self) -> None:
        pass

    # frequency evidence: one row per X group, built from per-value counts
    def frequency_pass(self, top: Column, total: Column, values: Column,
                       non_null_values: Column, custom: Column | None) -> Column:
        raise NotImplementedError

    # extremes evidence: one row per X group
    def extremes_pass(self, lo: Column, hi: Column, non_null: Column, rows: Column,
                      dtype: T.DataType, rhs_name: str) -> Column:
        raise NotImplementedError

    def extremes_metric(self, lo: Column, hi: Column, dtype: T.DataType,
                        rhs_name: str) -> Column | None:
        return None

    def custom_aggregate(self, n: Column, value_is_null: Column) -> Column | None:
        return None

    def value_aggregate(self, value: Column) -> Column | None:
        """A boolean aggregate over the group's right-hand values, in place of the extremes."""
        return None

    def signature(self) -> str:
        """The criterion and its parameters as text, to recognise a stored search."""
        return repr(self)

    def frequency_checks(self, top: Column, total: Column) -> dict[str, Column]:
        """Extra named group tests; the plan reports how many groups fail each."""
        return {}

    def extremes_checks(self, lo: Column, hi: Column, non_null: Column, rows: Column,
                        dtype: T.DataType, rhs_name: str) -> dict[str, Column]:
        """As ``frequency_checks``, for the extremes plan."""
        return {}

    # table-level verdict from the reduced statistics of one candidate
    def holds(self, stats: Mapping[str, object]) -> bool:
        return stats["failing"] == 0


@dataclass
class Exact(Criterion):
    """Every group has one value of ``A``.

    ``nulls="value"`` treats NULL as a value of its own (5 and NULL disagree);
    ``nulls="ignore"`` skips NULL right-hand values, so an all-NULL group passes.
    """

    nulls: str = "value"
    kind: str = "exact"

    def validate(self) -> None:
        if self.nulls not in ("value", "ignore"):
            raise ValueError(f"nulls must be 'value' or 'ignore', not {self.nulls!r}")

    def frequency_pass(self, top, total, values, non_null_values, custom):
        if self.nulls == "value":
            return values <= 1
        return non_null_values <= 1

    def extremes_pass(self, lo, hi, non_null, rows, dtype, rhs_name):
        if self.nulls == "value":
            return lo.eqNullSafe(hi) & ((non_null == 0) | (non_null == rows))
        return lo.eqNullSafe(hi)


@dataclass
class Soft(Criterion):
    """The commonest value of ``A`` (NULL counting) covers a share ``>= tau``.

    ``scope="group"`` applies the share to every group;
    ``scope="table"`` sums the commonest-value counts over all groups and compares
    them with ``tau`` times the row count.  Shares are compared exactly in decimal.
    """

    tau: float = 0.8
    scope: str = "group"
    kind: str = ""
    plan = "frequency"

    def __post_init__(self):
        if not self.kind:
            self.kind = "soft" if self.scope == "group" else "soft_global"
        self.one_group_refutes = self.scope == "group"

    def validate(self) -> None:
        tau = _as_decimal(self.tau)
        if not (Decimal(0) < tau <= Decimal(1)):
            raise ValueError(f"tau must lie in (0, 1], not {self.tau}")
        if self.scope not in ("group", "table"):
            raise ValueError(f"scope must be 'group' or 'table', not {self.scope!r}")

    def frequency_pass(self, top, total, values, non_null_values, custom):
        return top >= F.lit(_as_decimal(self.tau)) * total

    def holds(self, stats):
        if self.scope == "group":
            return stats["failing"] == 0
        total = stats["total"] or 0
        return Decimal(stats["sum_top"] or 0) >= _as_decimal(self.tau) * Decimal(total)


@dataclass
class Delta(Criterion):
    """Values of ``A`` in a group lie within a tolerance.

    Numeric ``A``: ``max - min <= delta`` in exact decimal at ``scale`` places
    (``arithmetic="decimal"``), or ``max - min < delta`` in doubles
    (``arithmetic="float"``).  A group mixing NaN with numbers fails; a group
    whose non-NULL values are all NaN passes.  Time ``A``: ``max - min`` under
    ``delta`` minutes.  Date ``A``: the day spread, in microseconds, under the
    same limit.  All-NULL groups pass.  ``per_column`` overrides the tolerance
    by right-hand column name (numbers in the column's unit, minutes for time).
    """

    delta: float = 0.1
    per_column: Mapping[str, float] = field(default_factory=dict)
    arithmetic: str = "decimal"
    scale: int = 9
    kind: str = "delta"

    def validate(self) -> None:
        for d in [self.delta, *self.per_column.values()]:
            if d is None or _as_decimal(d) < 0:
                raise ValueError(f"delta must be non-negative, not {d}")
        if self.arithmetic not in ("decimal", "float"):
            raise ValueError("arithmetic must be 'decimal' or 'float'")

    def rhs_allowed(self, dtype):
        return is_numeric(dtype) or is_time(dtype) or is_date(dtype)

    def tolerance(self, rhs_name: str):
        return self.per_column.get(rhs_name, self.delta)

    def _decimal_type(self):
        return T.DecimalType(21 + self.scale, self.scale)

    def _spread(self, lo, hi, dtype, rhs_name):
        if is_time(dtype):
            # the interval between two times without a zone passes through no clock change
            seconds = (hi - lo).cast("interval second").cast("decimal(18,6)")
            return (seconds * MICROS_PER_SECOND).cast("bigint")
        if is_date(dtype):
            return F.datediff(hi, lo).cast("bigint") * F.lit(MICROS_PER_DAY)
        if self.arithmetic == "float":
            return hi.cast("double") - lo.cast("double")
        dt = self._decimal_type()
        return hi.try_cast(dt) - lo.try_cast(dt)

    def extremes_pass(self, lo, hi, non_null, rows, dtype, rhs_name):
        d = self.tolerance(rhs_name)
        spread = self._spread(lo, hi, dtype, rhs_name)
        if is_time(dtype) or is_date(dtype):
            limit = int(_as_decimal(d) * MICROS_PER_MINUTE)
            within = spread < F.lit(limit)
        elif self.arithmetic == "float":
            within = spread < F.lit(float(d))
        else:
            within = spread <= F.lit(_as_decimal(d))
        # equal extremes settle all-NULL, all-NaN and out-of-range groups
        return F.coalesce(within, F.lit(False)) | lo.eqNullSafe(hi)

    def extremes_metric(self, lo, hi, dtype, rhs_name):
        return self._spread(lo, hi, dtype, rhs_name)


class Several(Criterion):
    """Criteria of one plan tested together; candidates get a count ``fail_<n>`` for the n-th.

    They must judge groups, not the whole table.
    """

    kind = "several"

    def __init__(self, criteria: list[Criterion]) -> None:
        self.criteria = criteria
        self.plan = criteria[0].plan

    def frequency_pass(self, top, total, values, non_null_values, custom):
        return F.lit(True)

    def extremes_pass(self, lo, hi, non_null, rows, dtype, rhs_name):
        return F.lit(True)

    def frequency_checks(self, top, total):
        return {f"fail_{n}": c.frequency_pass(top, total, F.col("values"), F.col("non_null_values"), None)
                for n, c in enumerate(self.criteria)}

    def extremes_checks(self, lo, hi, non_null, rows, dtype, rhs_name):
        return {f"fail_{n}": c.extremes_pass(lo, hi, non_null, rows, dtype, rhs_name)
                for n, c in enumerate(self.criteria) if c.rhs_allowed(dtype)}


@dataclass
class Custom(Criterion):
    """A caller's own group test, evaluated once per group as an aggregate.

    ``values(a)`` returns a boolean *aggregate* Column over the group's rows, where
    ``a`` is the right-hand column; a NULL verdict fails.  For example
    ``lambda a: F.max(a) - F.min(a) <= 5`` allows a range of five.

    ``test(n, value_is_null)`` returns one over the group's value distribution: one
    row per distinct ``A`` value, where ``n`` is that value's row count and
    ``value_is_null`` marks the NULL value.  For example
    ``lambda n, isnull: F.count(F.lit(1)) <= 2`` allows at most two distinct values.
    """

    name: str = "custom"
    test: Callable[[Column, Column], Column] | None = None
    values: Callable[[Column], Column] | None = None

    @property
    def kind(self):
        return self.name

    @property
    def plan(self):
        return "extremes" if self.values is not None else "frequency"

    def signature(self) -> str:
        if self.values is not None:
            return f"Custom({self.name}, {self.values(F.col('value'))})"
        return f"Custom({self.name}, {self.test(F.col('n'), F.col('value_is_null'))})"

    def validate(self) -> None:
        if (self.test is None) == (self.values is None):
            raise ValueError("a custom criterion needs one test, of the values or of their counts")

    def value_aggregate(self, value):
        return None if self.values is None else self.values(value)

    def custom_aggregate(self, n, value_is_null):
        return self.test(n, value_is_null)

    def frequency_pass(self, top, total, values, non_null_values, custom):
        return custom
