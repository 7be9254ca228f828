"""Column expressions for crash labels."""

from crashlens.functions.labels import (
    any_contains, any_of, age_band, clean_label, clean_vin, contains_word, first_digits_int,
    is_known, lenient_int, licensed, not_in_labels, valid_vin,
)
