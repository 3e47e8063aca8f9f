"""Column expressions shared by the operators: time parsing, money, pay rules, checks."""

from tallyhouse.functions.money import round_half_away, to_money, to_money6
from tallyhouse.functions.reward import courier_reward
from tallyhouse.functions.rules import violations
from tallyhouse.functions.times import (
    DEFAULT_CURSOR, OPEN_END, parse_text_time, parse_whole_second_time, time_literal,
    truncate_to_second,
)

__all__ = [
    "DEFAULT_CURSOR", "OPEN_END", "courier_reward", "parse_text_time", "parse_whole_second_time",
    "round_half_away", "time_literal", "to_money", "to_money6", "truncate_to_second", "violations",
]
