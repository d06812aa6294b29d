"""SQL expressions over a dish's recipe slots.

The aggregates count each slot once even if its recipe line is duplicated, so grouping lines by
dish also deduplicates redelivered rows without an extra shuffle.
"""

from platewise.schema import STANDARD_SLOTS, slot_numbers


def is_slot_filled(slot: int) -> str:
    """Build a predicate that checks whether the slot has both an ingredient and a quantity."""
    return f"(ingredient_{slot} IS NOT NULL AND qty_g_{slot} IS NOT NULL)"


def count_filled_slots(num_slots: int = STANDARD_SLOTS) -> str:
    """Count the filled slots in a dish row."""
    return (
        "("
        + " + ".join(
            f"bigint({is_slot_filled(slot)})" for slot in slot_numbers(num_slots)
        )
        + ")"
    )


def select_slot_column(prefix: str, num_slots: int = STANDARD_SLOTS) -> str:
    """Select the column ``<prefix>_N``, where N is the value of the row's ``slot`` column."""
    return (
        "CASE slot "
        + " ".join(
            f"WHEN {slot} THEN {prefix}_{slot}" for slot in slot_numbers(num_slots)
        )
        + " END"
    )


def slot_value(value: str, slot: int) -> str:
    """Build an aggregate that takes ``value`` from the recipe line for the given slot."""
    return f"max(if(slot = {slot}, {value}, NULL))"


def slot_sum(value: str, num_slots: int = STANDARD_SLOTS) -> str:
    """Build an aggregate that sums in slot order. Adding doubles in another order can change the rounded cent."""
    return (
        "("
        + " + ".join(
            f"coalesce({slot_value(value, slot)}, 0D)"
            for slot in slot_numbers(num_slots)
        )
        + ")"
    )


def slot_count(condition: str) -> str:
    """Build an aggregate that counts the distinct slots whose recipe line satisfies the condition."""
    return f"bigint(bit_count(bit_or(if({condition}, shiftleft(1L, int(slot)), 0L))))"
