"""Column expressions shared by the cleaning jobs and the analyses."""
from emporium.functions.dates import age_at, parse_date
from emporium.functions.money import parse_money

__all__ = [
    "age_at",
    "parse_date",
    "parse_money",
]
