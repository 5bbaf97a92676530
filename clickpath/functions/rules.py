"""Ordered rule lists that classify events, and the funnel step list.

A rule matches on the (already lower-cased) event name, the event value or
the source.  A name pattern containing ``%`` is a SQL ``LIKE`` pattern (``%``
is any run of characters); any other pattern is an exact comparison.  The
first matching rule gives the label; when none matches, the list's fallback
applies.  The lists are folded into one ``CASE WHEN`` chain, so
classification stays a single JVM-side expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The checkout pay button value that marks a payment attempt (case-sensitive).
PAY_VALUE = "AccessCheckout.Pay"


@dataclass(frozen=True)
class Rule:
    """``label`` applies when any name pattern, the value or the source matches."""

    label: object
    names: tuple[str, ...] = ()
    value: str | None = None
    source: str | None = None


def _name_test(name: Column, pattern: str) -> Column:
    return name.like(pattern) if "%" in pattern else name == F.lit(pattern)


def rule_condition(rule: Rule, name: Column, value: Column, source: Column) -> Column:
    tests = [_name_test(name, p) for p in rule.names]
    if rule.value is not None:
        tests.append(value == F.lit(rule.value))
    if rule.source is not None:
        tests.append(source == F.lit(rule.source))
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return cond


def classify(rules: list[Rule], name="event_name", value="event_value", source="source", fallback=None) -> Column:
    """First-match classification as one ``CASE WHEN`` expression.

    ``fallback`` is a Column (for example the name itself) or None for NULL.
    """
    name_c = F.col(name) if isinstance(name, str) else name
    value_c = F.col(value) if isinstance(value, str) else value
    source_c = F.col(source) if isinstance(source, str) else source
    expr = None
    for rule in rules:
        cond = rule_condition(rule, name_c, value_c, source_c)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr.otherwise(fallback) if fallback is not None else expr


# Coarse event category; falls back to the name itself.
CATEGORY_RULES = [
    Rule("access_checkout_pay", value=PAY_VALUE),
    Rule("load", names=("/",)),
    Rule("onboarding", names=("%onboarding%",)),
    Rule("search", names=("/search",)),
    Rule("explore", names=("/songs/access",)),
    Rule("feed", names=("/exclusives",)),
    Rule("access_checkout_page", names=("/access/%/checkout",)),
    Rule("access_page", names=("/access/%",)),
    Rule("password_page", names=("/set-password",)),
    Rule("Purchase", names=("buy_ticket",)),
    Rule("Interaction", source="press"),
]

# Funnel step label; falls back to the name itself.
STEP_RULES = [
    Rule("1.onboarding_main", names=("/onboarding",)),
    Rule("1.onboarding_intro", names=("/onboarding/intro",)),
    Rule("1.onboarding_loading", names=("/onboarding/loading",)),
    Rule("1.onboarding_pick_genres", names=("%/onboarding/pick-genres%",)),
    Rule("1.onboarding_pick_artists", names=("/onboarding/pick-artists", "%artistonboarding%")),
    Rule("1.onboarding_link_streaming", names=("%onboarding/link-streaming-service%",)),
    Rule("1.onboarding_callback", names=("%onboarding%callback%",)),
    Rule("1.onboarding_close", names=("%onboarding%close%",)),
    Rule("3.search", names=("/search",)),
    Rule("5.explore", names=("/songs/access",)),
    Rule("6.feed", names=("/exclusives",)),
    Rule("7.access_checkout_page", names=("/access/%/checkout",)),
    Rule("4.access_page", names=("/access/%",)),
    Rule("2.password_submit", names=("%password%",)),
    Rule("9.buy_ticket", names=("buy_ticket",)),
    Rule("8.access_checkout_pay", value=PAY_VALUE),
    Rule("load", names=("/",)),
]

# Numbered stage of the app journey; no fallback (NULL).
STAGE_RULES = [
    Rule(8, value=PAY_VALUE),
    Rule(1, names=("%onboarding%",)),
    Rule(3, names=("/search",)),
    Rule(5, names=("/songs/access",)),
    Rule(6, names=("/exclusives",)),
    Rule(7, names=("/access/%/checkout",)),
    Rule(4, names=("/access/%",)),
    Rule(2, names=("/set-password",)),
    Rule(9, names=("buy_ticket",)),
]

# Onboarding funnel steps in display order; each label is STEP_PREFIX + step.
STEP_PREFIX = "1.onboarding_"
ONBOARDING_STEPS = ("main", "loading", "pick_genres", "link_streaming", "callback", "intro", "pick_artists", "close")


def event_category(name="event_name", value="event_value", source="source") -> Column:
    return classify(CATEGORY_RULES, name, value, source, fallback=F.col(name) if isinstance(name, str) else name)


def step_label(name="event_name", value="event_value", source="source") -> Column:
    return classify(STEP_RULES, name, value, source, fallback=F.col(name) if isinstance(name, str) else name)


def stage_number(name="event_name", value="event_value", source="source") -> Column:
    return classify(STAGE_RULES, name, value, source).cast("long")


def step_labels(steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX) -> list[str]:
    return [prefix + s for s in steps]
