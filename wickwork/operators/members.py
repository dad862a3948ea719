"""Symbol filters for dashboards."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MemberSet:
    """The set of ``listed`` symbols, or its complement if ``inverted``. Null is a valid member.

    Build one from ``ALL_MEMBERS`` and ``make_member_set`` with ``|`` (union) and ``-`` (except).
    """

    listed: frozenset[str | None]
    inverted: bool = False

    def __invert__(self) -> "MemberSet":
        return MemberSet(self.listed, not self.inverted)

    def __contains__(self, symbol: str | None) -> bool:
        return (symbol in self.listed) != self.inverted

    def __or__(self, other: "MemberSet") -> "MemberSet":
        inverted = self.inverted or other.inverted
        all_listed = self.listed | other.listed
        listed = (
            symbol
            for symbol in all_listed
            if (symbol in self or symbol in other) != inverted
        )
        return MemberSet(frozenset(listed), inverted)

    def __sub__(self, other: "MemberSet") -> "MemberSet":
        return ~(~self | other)

    def holds(self, symbol: Column) -> Column:
        """Return a membership predicate that is never null and supports partition pruning."""
        is_listed = symbol.isin(sorted(self.listed - {None}))
        is_member = ~is_listed if self.inverted else is_listed
        return (
            symbol.isNull() | is_member
            if None in self
            else symbol.isNotNull() & is_member
        )


ALL_MEMBERS = MemberSet(frozenset(), inverted=True)


def make_member_set(*symbols: str | None) -> MemberSet:
    """Build a set of exactly these symbols. Matching is case- and whitespace-sensitive."""
    return MemberSet(frozenset(symbols))


def include_symbols(bars: DataFrame, symbols: Iterable[str | None]) -> DataFrame:
    """Filter bars to the given symbols."""
    return bars.filter(make_member_set(*symbols).holds(F.col("symbol")))


def exclude_symbols(bars: DataFrame, symbols: Iterable[str | None]) -> DataFrame:
    """Filter out the given symbols. Bars with a null symbol are dropped only if None is listed."""
    return bars.filter((ALL_MEMBERS - make_member_set(*symbols)).holds(F.col("symbol")))


def get_symbol_domain(bars: DataFrame, selection: MemberSet = ALL_MEMBERS) -> DataFrame:
    """Return the symbols available to a filter, each with its row count and ``selected`` flag."""
    return (
        bars.groupBy("symbol")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("selected", selection.holds(F.col("symbol")))
    )
