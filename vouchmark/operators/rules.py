"""Ordered rules over boolean columns, where the first matching rule determines the verdict."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, size, when


@dataclass(frozen=True)
class Rule:
    """A rule that matches rows where every flag in ``needs`` is true and every flag in ``forbids`` is false."""

    name: str
    verdict: bool
    needs: tuple[str, ...] = ()
    forbids: tuple[str, ...] = ()

    def fits(self) -> Column:
        """Return whether this rule matches a row, independently of other rules."""
        conditions = [*map(col, self.needs), *(~col(flag) for flag in self.forbids)]
        return reduce(and_, conditions) if conditions else lit(True)


@dataclass(frozen=True)
class RuleChain:
    """Rules in evaluation order, with a default rule for unmatched rows."""

    rules: tuple[Rule, ...]
    default: Rule

    def deciding_rule(self) -> Column:
        """Return the name of the first matching rule."""
        return coalesce(*self._names_if_fitting(), lit(self.default.name))

    def fitting_rules(self) -> Column:
        """Return the names of all matching rules in order, or just the default rule if none match."""
        matching_names = array_compact(array(*self._names_if_fitting()))
        return when(size(matching_names) > 0, matching_names).otherwise(
            array(lit(self.default.name))
        )

    def verdict(self) -> Column:
        """Return the verdict of the first matching rule. Trailing rules with the default verdict are skipped."""
        rules = list(self.rules)
        while rules and rules[-1].verdict == self.default.verdict:
            rules.pop()
        return coalesce(
            *(when(rule.fits(), rule.verdict) for rule in rules),
            lit(self.default.verdict),
        )

    def amended(
        self, name: str, add: Sequence[str] = (), drop: Sequence[str] = ()
    ) -> RuleChain:
        """Return a copy of the chain with required flags added to or dropped from the named rule."""
        if name not in {rule.name for rule in self.rules}:
            raise KeyError(f"There is no rule {name}.")

        def update_required_flags(rule: Rule) -> Rule:
            return replace(
                rule, needs=(*(flag for flag in rule.needs if flag not in drop), *add)
            )

        return replace(
            self,
            rules=tuple(
                update_required_flags(rule) if rule.name == name else rule
                for rule in self.rules
            ),
        )

    def _names_if_fitting(self) -> list[Column]:
        return [when(rule.fits(), rule.name) for rule in self.rules]
