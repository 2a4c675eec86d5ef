"""Column expressions: parsing rules, date derivations and row keys."""

from hsaflow.functions.dates import (DEFAULT_AS_OF, age_at, as_of_value, days_between, month_key,
                                     ntz_literal, tenure_months, year_bounds, year_third)
from hsaflow.functions.parsing import (MONEY_TYPE, clean_text, parse_int, parse_long, parse_money,
                                       parse_person_id, parse_timestamp)

__all__ = [
    "DEFAULT_AS_OF", "MONEY_TYPE", "age_at", "as_of_value",
    "clean_text", "days_between", "month_key", "ntz_literal", "parse_int", "parse_long",
    "parse_money", "parse_person_id", "parse_timestamp", "tenure_months", "year_bounds",
    "year_third",
]
