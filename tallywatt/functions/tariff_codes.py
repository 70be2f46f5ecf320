"""Parse the fuel, registers, product and region from tariff codes such as ``E-2R-DRIFT-22-10-01-C``."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, length, lit, pmod, substring, when

from tallywatt.functions.clock import DAY, HALF_HOUR, HOUR, MINUTE
from tallywatt.schemas import (
    DAY_REGISTER,
    ELECTRICITY,
    GAS,
    NIGHT_REGISTER,
    STANDARD_REGISTER,
)

TWO_REGISTER_PREFIX = "E-2R"

_TIME_OF_DAY_PATTERN = re.compile(r"([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?")


def _seconds_after_midnight(text: str) -> int:
    match = _TIME_OF_DAY_PATTERN.fullmatch(text)
    if not match:
        raise ValueError(f"A night window needs times like 00:30, not {text!r}")
    return int(match[1]) * HOUR + int(match[2]) * MINUTE


@dataclass(frozen=True)
class NightWindow:
    """The daily window in which a two-register meter uses its night register, in UTC all year, at minute precision."""

    start: str = "00:30"
    end: str = "07:30"

    def __post_init__(self) -> None:
        _seconds_after_midnight(self.start)
        _seconds_after_midnight(self.end)

    @classmethod
    def parse(cls, text: str) -> "NightWindow":
        """Parse a window like ``22:30-04:30``; raise ``ValueError`` if it is malformed."""
        start, _, end = text.partition("-")
        return cls(start, end)

    def __str__(self) -> str:
        return f"{self.start}-{self.end}"

    def holds_reading(self, interval_start: Column) -> Column:
        """Return whether a reading starts between the window's first and last half-hour slots, inclusive.

        The window may wrap past midnight. If its first and last slots are the same, it matches nothing.
        """
        first_slot = _seconds_after_midnight(self.start)
        last_slot = _seconds_after_midnight(self.end) - HALF_HOUR
        if first_slot == last_slot:
            return lit(False)
        time_of_day = pmod(interval_start, lit(DAY))
        return (
            time_of_day.between(first_slot, last_slot)
            if first_slot < last_slot
            else ~time_of_day.between(last_slot + 1, first_slot - 1)
        )

    def holds_instant(self, instant: Column) -> Column:
        """Return whether an instant falls in a half-hour slot matched by ``holds_reading``."""
        slot_offset = pmod(
            instant - _seconds_after_midnight(self.start), lit(HALF_HOUR)
        )
        return self.holds_reading(instant - slot_offset)


DEFAULT_NIGHT_WINDOW = NightWindow()


def extract_fuel(tariff: Column, strict: bool = False) -> Column:
    """Return the fuel given by the code's first letter, or null. If ``strict``, a dash must follow the letter."""
    separator = "-" if strict else ""
    return when(tariff.startswith(f"E{separator}"), ELECTRICITY).when(
        tariff.startswith(f"G{separator}"), GAS
    )


def extract_product(tariff: Column) -> Column:
    """Return the code without its fuel, registers and region, or an empty string if it is too short."""
    return substring(tariff, 6, length(tariff) - 7)


def extract_region(tariff: Column) -> Column:
    """Return the region, which is the code's last character."""
    return substring(tariff, -1, 1)


def has_two_registers(tariff: Column) -> Column:
    """Return whether the tariff has separate day and night rates."""
    return tariff.startswith(TWO_REGISTER_PREFIX)


def required_registers(tariff: Column) -> Column:
    """Return the array of registers for which a tariff needs rates."""
    day_and_night = array(lit(DAY_REGISTER), lit(NIGHT_REGISTER))
    return when(has_two_registers(tariff), day_and_night).otherwise(
        array(lit(STANDARD_REGISTER))
    )


def resolve_register(tariff: Column, is_night: Column) -> Column:
    """Return the applicable register (day, night or standard), or null if the tariff is null."""
    is_two_register = has_two_registers(tariff)
    day_or_night = when(is_night, NIGHT_REGISTER).otherwise(DAY_REGISTER)
    return when(is_two_register, day_or_night).when(~is_two_register, STANDARD_REGISTER)
