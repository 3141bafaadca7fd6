"""Reading offered salaries out of free text.

A text qualifies when two or more digits are followed, possibly after white
space, by the currency mark ``Kč`` or ``CZK`` in any case.  The salary is the
first run of a digit followed by digits or white space anywhere in the text
(so a range gives its lower bound and an earlier small number spoils the
text); ordinary and no-break spaces are removed, trailing white space is
dropped, and what remains must be plain digits between the bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import WS

MIN_SALARY = 15000
MAX_SALARY = 200000

# Qualifying pattern: digits, optional white space, currency mark; any case.
CURRENCY_PATTERN = rf"(?iU)[0-9]{{2,}}{WS}*(?:Kč|CZK)"
# The first digit run that the salary is read from.
NUMBER_PATTERN = rf"(?U)([0-9](?:[0-9]|{WS})+)"


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mentions_salary(text) -> Column:
    """True when the text carries a currency amount."""
    return _col(text).rlike(CURRENCY_PATTERN)


def parse_salary(text, low: int = MIN_SALARY, high: int = MAX_SALARY) -> Column:
    """The salary read from the text as INT, or NULL when it does not parse."""
    run = F.regexp_extract(_col(text), NUMBER_PATTERN, 1)
    digits = F.regexp_replace(F.regexp_replace(run, r"[ \x{A0}]", ""), rf"(?U){WS}+$", "")
    digits = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    value = F.when(digits.rlike("^[0-9]{1,18}$"), digits.cast("long"))
    return F.when(value.between(low, high), value.cast("int"))
